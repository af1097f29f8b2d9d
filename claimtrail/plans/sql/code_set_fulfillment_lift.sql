-- uses: distinct_orders, code_set_lines, window_lines
WITH hits AS (
    SELECT DISTINCT code_set, order_number, order_number IN (SELECT order_number FROM window_lines) AS had
    FROM distinct_orders JOIN code_set_lines USING (link_key)
    WHERE claim_id IS NOT NULL AND service_date - order_day BETWEEN 0 AND 180
), counts AS (
    SELECT code_set, (SELECT count(*) FROM distinct_orders) AS total_orders, count(order_number) AS matched_orders,
           count(*) FILTER (NOT had) AS gained_orders,
           (SELECT count(DISTINCT order_number) FROM window_lines) - count(*) FILTER (had) AS lost_orders
    FROM (VALUES ('current'), ('expanded'), ('governed')) AS listed (code_set)
    LEFT JOIN hits USING (code_set)
    GROUP BY code_set
)
SELECT *, (20000 * matched_orders + total_orders) // nullif(2 * total_orders, 0) / 100 AS match_rate_pct FROM counts
