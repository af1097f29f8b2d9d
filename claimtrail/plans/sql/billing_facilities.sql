-- uses: equipment_claim_lines
SELECT location_key, location_name, location_state, location_city, location_zip, region_operations,
       count(DISTINCT claim_id) AS dme_claim_count, count(DISTINCT upper(rtrim(patient_number))) AS unique_patients,
       min(service_date) AS earliest_claim, max(service_date) AS latest_claim
FROM equipment_claim_lines
WHERE service_date > DATE '2024-08-19' AND location_key IN (SELECT location_key FROM dim_location)
GROUP BY ALL
