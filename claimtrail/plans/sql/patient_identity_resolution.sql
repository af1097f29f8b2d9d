-- uses: identity_rule_hits
WITH winners AS (
    SELECT * FROM identity_rule_hits QUALIFY precedence = min(precedence) OVER (PARTITION BY patient_id)
)
SELECT patient_id, min(patient_key) AS patient_key, method AS match_method, confidence AS match_confidence,
       count(method) AS candidates,
       CASE WHEN candidates = 0 THEN 'exception' WHEN candidates > 1 OR method = 'Fuzzy_Match' THEN 'review'
            ELSE 'linked' END AS outcome
FROM patient
LEFT JOIN winners USING (patient_id)
GROUP BY patient_id, method, confidence
