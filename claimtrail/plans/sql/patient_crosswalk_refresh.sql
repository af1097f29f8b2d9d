-- uses: patient_identity_resolution
WITH proposals AS (
    SELECT * FROM patient_identity_resolution p
    WHERE patient_key IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM patient_crosswalk x
        WHERE x.patient_id = p.patient_id AND upper(rtrim(x.match_method)) = 'MANUAL'
          AND (x.is_active OR x.patient_key = p.patient_key))
), judged AS (
    SELECT x.*, (x.is_active AND x.patient_key <> p.patient_key) IS TRUE AS is_replaced
    FROM patient_crosswalk x LEFT JOIN proposals p USING (patient_id)
)
SELECT crosswalk_id AS stored_id, patient_id, patient_key, match_method, match_confidence,
       is_active AND NOT is_replaced AS is_active, created_ts,
       if(is_replaced, TIMESTAMP '2025-08-19', updated_ts) AS updated_ts,
       if(is_replaced, 'deactivated', 'kept') AS action
FROM judged
UNION ALL
SELECT NULL, patient_id, patient_key, match_method, match_confidence, true,
       TIMESTAMP '2025-08-19', TIMESTAMP '2025-08-19', 'inserted'
FROM proposals
ANTI JOIN (SELECT * FROM patient_crosswalk WHERE is_active) USING (patient_id, patient_key)
