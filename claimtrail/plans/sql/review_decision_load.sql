-- uses: patient_identity_resolution, standing_decisions
WITH rejected AS (
    SELECT * FROM standing_decisions WHERE NOT is_active
), hits AS (
    SELECT precedence, method, patient_id, patient_key
    FROM identity_rule_hits ANTI JOIN rejected USING (patient_id, patient_key)
    UNION ALL
    SELECT 0, 'Manual', patient_id, arg_max(patient_key, (updated_ts, crosswalk_id))
    FROM standing_decisions WHERE is_active GROUP BY patient_id
), found AS (
    SELECT patient_id, min(patient_key) AS patient_key, method AS match_method,
           CASE WHEN method IS NULL THEN 'exception' WHEN method = 'Manual' THEN 'confirmed'
                WHEN count(*) > 1 OR method = 'Fuzzy_Match' THEN 'review' ELSE 'linked' END AS outcome
    FROM patient
    LEFT JOIN (FROM hits QUALIFY precedence = min(precedence) OVER (PARTITION BY patient_id)) USING (patient_id)
    GROUP BY patient_id, method
)
SELECT patient_id, r.outcome AS previous_outcome,
       (SELECT count(*) FROM rejected x WHERE x.patient_id = r.patient_id) AS rejected_pairs,
       f.patient_key, f.match_method, f.outcome,
       CASE WHEN f.outcome IN ('review', 'exception') THEN if(r.outcome = 'linked', 'opened', 'waiting')
            ELSE if(r.outcome = 'linked', 'none', 'cleared') END AS queue_action
FROM patient_identity_resolution r JOIN found f USING (patient_id)
