-- Each staged record with its three mapping checks.
-- uses: order_staging_load
SELECT *,
       patient_id IN (SELECT patient_id FROM patient_crosswalk) AS patient_mapped,
       facility_id IN (SELECT facility_id FROM facility WHERE mapped_location_key IS NOT NULL) AS facility_mapped,
       hcpcs_code IN (SELECT upper(rtrim(hcpcs_code)) FROM code_reference WHERE include_in_analysis) AS code_included
FROM order_staging_load
