-- uses: first_claim_per_order
WITH monthly AS (
    SELECT date_trunc('month', order_day)::DATE AS order_month,
           count(*) AS total_orders, count(transaction_id) AS matched_orders,
           (20000 * matched_orders + total_orders) // (2 * total_orders) / 100 AS match_rate_pct,
           quantile_cont(days_to_claim, 0.5) AS median_days, quantile_cont(days_to_claim, 0.9) AS p90_days
    FROM first_claim_per_order
    GROUP BY 1
)
SELECT this.*, round(this.match_rate_pct - earlier.match_rate_pct, 2) AS rate_change
FROM monthly this
LEFT JOIN monthly earlier ON earlier.order_month + INTERVAL 1 MONTH = this.order_month
