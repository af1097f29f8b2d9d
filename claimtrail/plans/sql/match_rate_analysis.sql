-- uses: order_claim_pairs
SELECT count(*) AS total_orders, count(days_to_claim) AS matched_orders,
       (20000 * matched_orders + total_orders) // nullif(2 * total_orders, 0) / 100 AS match_rate_pct,
       (sum(days_to_claim) // nullif(matched_orders, 0))::BIGINT AS avg_days_to_claim,
       quantile_cont(days_to_claim, 0.5) AS median_days_to_claim,
       quantile_cont(days_to_claim, 0.9) AS p90_days_to_claim
FROM order_claim_pairs
