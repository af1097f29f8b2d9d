-- uses: first_claim_per_order, window_lines
WITH month_ends AS (
    SELECT last_day(DATE '2024-08-01' + to_months(step::INT)) AS month_end FROM range(12) AS steps (step)
), known AS (
    SELECT month_end, facility_id, matched,
           EXISTS (SELECT 1 FROM window_lines w
                   WHERE w.order_number = o.order_number AND w.posted_ts::DATE <= month_end) AS was_matched
    FROM first_claim_per_order o
    JOIN month_ends ON month_end - order_day BETWEEN 0 AND 180
)
SELECT month_end, facility_id, count(*) AS total_orders,
       count(*) FILTER (was_matched) AS matched_then, count(*) FILTER (matched) AS matched_now,
       (20000 * matched_then + total_orders) // (2 * total_orders) / 100 AS rate_then_pct,
       (20000 * matched_now + total_orders) // (2 * total_orders) / 100 AS rate_now_pct
FROM known
GROUP BY month_end, facility_id
