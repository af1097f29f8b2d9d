-- uses: checked_current_orders, scored_order_matches
WITH best AS (
    SELECT order_id, transaction_id, m.service_date, match_score, upper(rtrim(line_status)) AS status
    FROM scored_order_matches m JOIN fact_transactions USING (transaction_id)
    WHERE valid_timing = 1
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY match_score DESC, m.service_date, transaction_id) = 1
)
SELECT order_id, order_ts, facility_id, dme_category, patient_mapped, facility_mapped, code_included,
       transaction_id, service_date, match_score,
       CASE WHEN status = 'PAID' THEN 'filled' WHEN status = 'DENIED' THEN 'denied'
            WHEN transaction_id IS NOT NULL OR order_ts >= TIMESTAMP '2025-02-20' THEN 'pending'
            ELSE 'not_filled' END AS fulfillment_status
FROM checked_current_orders
LEFT JOIN best USING (order_id)
