-- uses: checked_current_orders, transaction_change_merge
WITH best AS (
    SELECT order_id, transaction_id, service_date, upper(rtrim(line_status)) AS status, last_change_seq,
           (0.4 * match_confidence + if(upper(rtrim(procedure_code)) = hcpcs_code, 0.6, 0.3))::DECIMAL(5, 3) AS match_score
    FROM checked_current_orders
    JOIN patient_crosswalk x USING (patient_id)
    JOIN facility USING (facility_id)
    JOIN transaction_change_merge l ON l.patient_key = x.patient_key AND location_key = mapped_location_key
    LEFT JOIN dim_procedure USING (procedure_key)
    WHERE code_included AND upper(rtrim(transaction_type)) = 'CHARGE' AND match_score >= 0.7
      AND service_date::TIMESTAMP BETWEEN order_ts AND order_ts + INTERVAL 180 DAY
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY match_score DESC, service_date, transaction_id) = 1
)
SELECT order_id, record_id, facility_id, transaction_id, service_date, match_score,
       CASE WHEN status = 'PAID' THEN 'filled' WHEN status = 'DENIED' THEN 'denied'
            WHEN transaction_id IS NOT NULL OR order_ts >= TIMESTAMP '2025-02-20' THEN 'pending'
            ELSE 'not_filled' END AS fulfillment_status,
       last_change_seq
FROM checked_current_orders LEFT JOIN best USING (order_id)
