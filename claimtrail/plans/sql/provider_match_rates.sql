-- uses: first_claim_per_order
SELECT provider_name, count(*) AS total_orders, count(transaction_id) AS matched_orders,
       (20000 * matched_orders + total_orders) // (2 * total_orders) / 100 AS match_rate_pct,
       avg(days_to_claim) AS avg_days,
       quantile_cont(days_to_claim, 0.5) AS median_days, quantile_cont(days_to_claim, 0.9) AS p90_days
FROM first_claim_per_order
GROUP BY provider_name
