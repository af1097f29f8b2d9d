-- uses: distinct_orders, code_set_lines
WITH firsts AS (
    SELECT s.code_set, order_number, order_day, min(service_date - order_day) AS days
    FROM distinct_orders o
    CROSS JOIN (VALUES ('current'), ('expanded'), ('governed')) AS s (code_set)
    LEFT JOIN (FROM code_set_lines WHERE claim_id IS NOT NULL) l
      ON l.code_set = s.code_set AND l.link_key = o.link_key AND service_date - order_day BETWEEN 0 AND 180
    GROUP BY ALL
), monthly AS (
    SELECT code_set, date_trunc('month', order_day)::DATE AS order_month,
           count(*) AS total_orders, count(days) AS matched_orders,
           (20000 * matched_orders + total_orders) // (2 * total_orders) / 100 AS match_rate_pct,
           quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days
    FROM firsts
    GROUP BY 1, 2
)
SELECT this.*, round(this.match_rate_pct - earlier.match_rate_pct, 2) AS rate_change,
       round(this.match_rate_pct - base.match_rate_pct, 2) AS restatement
FROM monthly this
JOIN monthly base ON base.code_set = 'current' AND base.order_month = this.order_month
LEFT JOIN monthly earlier
  ON earlier.code_set = this.code_set AND earlier.order_month + INTERVAL 1 MONTH = this.order_month
