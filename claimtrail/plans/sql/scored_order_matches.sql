-- uses: checked_current_orders, described_lines
SELECT order_id, crosswalk_id, transaction_id, patient_id, x.patient_key, location_key, order_ts, hcpcs_code,
       dme_category, service_date, match_confidence,
       ((service_date::TIMESTAMP BETWEEN order_ts AND order_ts + INTERVAL 180 DAY) IS TRUE)::INT AS valid_timing,
       ((code = hcpcs_code) IS TRUE)::INT AS exact_code_match,
       (0.4 * match_confidence + 0.3 * (valid_timing + exact_code_match))::DECIMAL(5, 3) AS match_score
FROM checked_current_orders
JOIN patient_crosswalk x USING (patient_id)
JOIN facility USING (facility_id)
JOIN described_lines l ON l.patient_key = x.patient_key AND location_key = mapped_location_key
WHERE code_included AND upper(rtrim(transaction_type)) = 'CHARGE' AND match_score >= 0.7
