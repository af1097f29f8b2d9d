-- uses: reported_lines
SELECT upper(rtrim(patient_number)) AS patient_number,
       max(location_state) AS location_state, max(location_name) AS location_name,
       max(procedure_code) AS procedure_code, max(service_date) AS service_date
FROM reported_lines
GROUP BY 1
