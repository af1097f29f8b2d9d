SELECT 'PatientCrosswalkAccuracy' AS test_name, if(count(*) > 0, 'FAIL', 'PASS') AS result,
       count(*) AS error_count, DATE '2025-08-19' AS test_date
FROM (SELECT count(*) FILTER (is_active) AS mappings FROM patient_crosswalk GROUP BY patient_id)
WHERE mappings > 1
