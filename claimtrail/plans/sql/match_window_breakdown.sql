-- uses: order_extract, claim_extract
SELECT count(*) AS total_orders,
       count(*) FILTER (gap BETWEEN 0 AND 90) AS matched_0_90_days,
       count(*) FILTER (gap BETWEEN 91 AND 180) AS matched_91_180_days,
       matched_0_90_days + matched_91_180_days AS total_matched,
       count(*) FILTER (gap < 0) AS claims_before_order,
       (20000 * matched_0_90_days + total_orders) // nullif(2 * total_orders, 0) / 100 AS match_rate_0_90_pct,
       (20000 * matched_91_180_days + total_orders) // nullif(2 * total_orders, 0) / 100 AS match_rate_91_180_pct,
       (20000 * total_matched + total_orders) // nullif(2 * total_orders, 0) / 100 AS total_match_rate_pct
FROM (SELECT service_date - order_day AS gap FROM order_extract LEFT JOIN claim_extract USING (link_key))
