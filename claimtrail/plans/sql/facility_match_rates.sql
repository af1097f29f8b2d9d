-- uses: order_claim_pairs
SELECT *,
       row_number() OVER (
           ORDER BY match_rate_pct, total_orders DESC, facility_state NULLS LAST, facility_name NULLS LAST
       )::INT AS review_rank,
       review_rank <= 10 AS for_review
FROM (
    SELECT facility_state, facility_name, count(*) AS total_orders, count(transaction_id) AS matched_orders,
           (20000 * matched_orders + total_orders) // (2 * total_orders) / 100 AS match_rate_pct
    FROM order_claim_pairs
    GROUP BY facility_state, facility_name
    HAVING count(*) >= 10)
