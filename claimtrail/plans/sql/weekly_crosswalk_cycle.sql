-- uses: fulfillment_mart_build, patient_crosswalk_refresh, facility_crosswalk_refresh, standing_decisions
WITH mappings AS (
    SELECT patient_id, patient_key, match_confidence
    FROM patient_crosswalk_refresh x ANTI JOIN (FROM standing_decisions WHERE NOT is_active) USING (patient_id, patient_key)
    WHERE x.is_active
), best AS (
    SELECT order_id, transaction_id AS best_id, upper(rtrim(line_status)) AS status,
           (0.4 * match_confidence + if(code = hcpcs_code, 0.6, 0.3))::DECIMAL(5, 3) AS score
    FROM checked_current_orders
    JOIN mappings USING (patient_id)
    JOIN facility_crosswalk_refresh USING (facility_id)
    JOIN described_lines USING (patient_key, location_key)
    WHERE code_included AND upper(rtrim(transaction_type)) = 'CHARGE' AND score >= 0.7
      AND service_date::TIMESTAMP BETWEEN order_ts AND order_ts + INTERVAL 180 DAY
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY score DESC, service_date, transaction_id) = 1
)
SELECT order_id, patient_id IN (SELECT patient_id FROM mappings) AS patient_mapped,
       location_key IS NOT NULL AS facility_mapped, best_id AS transaction_id, score AS match_score,
       CASE WHEN status = 'PAID' THEN 'filled' WHEN status = 'DENIED' THEN 'denied'
            WHEN best_id IS NOT NULL OR o.order_ts >= TIMESTAMP '2025-02-20' THEN 'pending'
            ELSE 'not_filled' END AS fulfillment_status,
       m.transaction_id AS previous_transaction_id, m.fulfillment_status AS previous_status,
       CASE WHEN best_id IS NOT DISTINCT FROM m.transaction_id THEN 'same' WHEN best_id IS NULL THEN 'lost'
            WHEN m.transaction_id IS NULL THEN 'gained' ELSE 'moved' END AS match_change
FROM checked_current_orders o
LEFT JOIN facility_crosswalk_refresh USING (facility_id)
JOIN fulfillment_mart_build m USING (order_id)
LEFT JOIN best USING (order_id)
