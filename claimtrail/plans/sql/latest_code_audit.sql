-- uses: reported_lines
SELECT upper(rtrim(patient_number)) AS patient_number,
       max(procedure_code) AS reported_code, max(location_state) AS reported_state,
       max(service_date) AS latest_service_date,
       last(procedure_code ORDER BY service_date, transaction_id) AS latest_code,
       upper(rtrim(reported_code)) <> upper(rtrim(latest_code)) AS code_differs,
       count(DISTINCT upper(rtrim(location_state))) AS state_count
FROM reported_lines
WHERE patient_number IS NOT NULL
GROUP BY 1
