-- uses: incremental_order_load
WITH deliveries AS (
    SELECT *, order_status = 'Delivered' AND actual_delivery_ts >= order_ts AS is_timed,
           if(is_timed, actual_delivery_ts::DATE - order_ts::DATE, NULL) AS gap,
           if(is_timed, actual_delivery_ts <= expected_delivery_ts, NULL) AS on_time
    FROM incremental_order_load WHERE vendor_id IS NOT NULL
)
SELECT vendor_id, count(*) AS order_count, count(*) FILTER (order_status = 'Delivered') AS delivered,
       count(*) FILTER (order_status IN ('Cancelled', 'Denied')) AS stopped,
       quantile_cont(gap, 0.5) AS median_days, quantile_cont(gap, 0.9) AS p90_days,
       (20000 * count(*) FILTER (on_time) + count(on_time)) // nullif(2 * count(on_time), 0) / 100 AS on_time_pct
FROM deliveries
GROUP BY vendor_id
