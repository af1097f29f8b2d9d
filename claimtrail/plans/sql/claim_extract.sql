-- uses: equipment_claim_lines
SELECT transaction_id, claim_id, service_date, patient_key, patient_number,
       upper(regexp_replace(patient_number, '[- ]', '', 'g')) AS mrn_normalized,
       location_state AS facility_state, location_name AS facility_name,
       procedure_code, source_system_name, line_status, link_key
FROM equipment_claim_lines
