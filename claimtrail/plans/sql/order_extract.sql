-- uses: equipment_order_rows
SELECT order_number, order_date, order_day, provider_name, patient_id, facility_id, facility_state, facility_name, mrn,
       upper(regexp_replace(mrn, '[- ]', '', 'g')) AS mrn_normalized,
       first_name || ' ' || last_name AS patient_name,
       upper(rtrim(facility_state || '_' || mrn)) AS link_key
FROM equipment_order_rows
LEFT JOIN patient USING (patient_id)
LEFT JOIN facility USING (facility_id)
WHERE order_day > DATE '2024-02-19'
