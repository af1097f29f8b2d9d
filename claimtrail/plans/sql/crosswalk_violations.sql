SELECT crosswalk_id, patient_id, patient_key, list(rule ORDER BY rule) AS broken_rules
FROM (
    UNPIVOT (
        SELECT crosswalk_id, patient_id, patient_key,
               match_confidence NOT BETWEEN 0 AND 1 AS bad_confidence,
               upper(rtrim(match_method)) NOT IN ('EXACT_MRN', 'DOB_NAME', 'SSN', 'FUZZY_MATCH', 'MANUAL')
                   AS bad_method,
               is_active AND count(*) OVER (PARTITION BY patient_id, is_active) > 1 AS duplicate_active,
               is_active AND NOT EXISTS (
                   SELECT 1 FROM patient p WHERE p.patient_id = x.patient_id
                   AND upper(rtrim(coalesce(mrn, ''))) = upper(rtrim(clinical_mrn))) AS stale_clinical,
               is_active AND NOT EXISTS (
                   SELECT 1 FROM dim_patient b WHERE b.patient_key = x.patient_key
                   AND upper(rtrim(coalesce(patient_number, ''))) = upper(rtrim(billing_mrn))) AS stale_billing
        FROM patient_crosswalk x)
    ON bad_confidence, bad_method, duplicate_active, stale_clinical, stale_billing INTO NAME rule VALUE is_broken)
WHERE is_broken
GROUP BY ALL
