-- uses: distinct_orders, claim_extract
WITH gaps AS (
    SELECT order_number, coalesce(min(service_date - order_day), 9999) AS gap
    FROM distinct_orders o
    LEFT JOIN claim_extract c ON c.link_key = o.link_key AND service_date >= order_day
    GROUP BY order_number
)
SELECT window_days, count(gap) AS total_orders, count(*) FILTER (gap <= window_days) AS matched_orders,
       count(*) FILTER (gap > 180 AND gap <= window_days) AS gained_orders,
       count(*) FILTER (gap > window_days AND gap <= 180) AS lost_orders,
       (20000 * matched_orders + total_orders) // nullif(2 * total_orders, 0) / 100 AS match_rate_pct
FROM unnest([30, 60, 90, 180, 270, 365]) AS windows (window_days)
LEFT JOIN gaps ON true
GROUP BY window_days
