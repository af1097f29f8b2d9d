-- uses: code_coverage_analysis
SELECT procedure_code, procedure_description, claim_count, unique_patients,
       CASE WHEN regexp_matches(upper(procedure_description), 'WHEELCHAIR') THEN 'Wheelchair'
            WHEN regexp_matches(upper(procedure_description), 'MOBILITY|SCOOTER') THEN 'Mobility Device'
            WHEN regexp_matches(upper(procedure_description), 'CUSHION|SEAT') THEN 'Wheelchair Accessory'
            ELSE 'Other K-Code' END AS k_code_category
FROM code_coverage_analysis
WHERE procedure_code LIKE 'K%' AND claim_count >= 5
