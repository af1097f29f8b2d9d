-- uses: distinct_orders, window_lines
SELECT order_number, order_day, patient_id, facility_id, provider_name, o.link_key,
       transaction_id IS NOT NULL AS matched, transaction_id, claim_id, procedure_code, service_date, days_to_claim
FROM distinct_orders o
LEFT JOIN window_lines USING (order_number)
QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY service_date, transaction_id) = 1
