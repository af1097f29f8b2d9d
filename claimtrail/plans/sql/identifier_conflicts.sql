-- uses: order_extract, claim_extract
SELECT mrn_normalized,
       count(DISTINCT upper(rtrim(facility_state))) AS state_count,
       count(DISTINCT coalesce(mrn, patient_number)) AS spelling_count,
       count(DISTINCT patient_id) AS clinical_patients, count(DISTINCT patient_key) AS billing_patients,
       count(order_day) AS order_rows, count(transaction_id) AS claim_rows
FROM (SELECT * FROM order_extract UNION ALL BY NAME SELECT * FROM claim_extract)
WHERE mrn_normalized <> ''
GROUP BY mrn_normalized
HAVING greatest(state_count, spelling_count, clinical_patients, billing_patients) > 1
