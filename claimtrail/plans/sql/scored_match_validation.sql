-- uses: incremental_order_load, scored_order_matches
SELECT count(*) AS total_orders, count(*) FILTER (is_matched) AS matched_orders,
       (20000 * matched_orders + total_orders) // nullif(2 * total_orders, 0) / 100 AS match_rate_pct,
       (SELECT count(*) FROM scored_order_matches WHERE service_date::TIMESTAMP < order_ts) AS invalid_timing_records
FROM (SELECT order_id IN (SELECT order_id FROM scored_order_matches) AS is_matched FROM incremental_order_load)
