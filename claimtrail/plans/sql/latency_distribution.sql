-- uses: first_claim_per_order
SELECT count(*) AS total_orders, count(transaction_id) AS matched_orders,
       (20000 * matched_orders + total_orders) // nullif(2 * total_orders, 0) / 100 AS match_rate_pct,
       quantile_cont(days_to_claim, 0.5) AS p50_days, quantile_cont(days_to_claim, 0.9) AS p90_days,
       quantile_cont(days_to_claim, 0.95) AS p95_days
FROM first_claim_per_order
