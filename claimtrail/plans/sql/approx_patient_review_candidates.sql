-- uses: compared_people, patient_identity_resolution
WITH trigrams AS (
    SELECT *, count(*) OVER (PARTITION BY side, member_id) AS size
    FROM (SELECT DISTINCT side, member_id, substr(full_name, unnest(range(1, length(full_name) - 1)), 3) AS trigram
          FROM compared_people)
)
SELECT c.member_id AS patient_id, a.member_id AS patient_key, count(*) / (c.size + a.size - count(*)) AS similarity
FROM trigrams c
JOIN trigrams a USING (trigram)
WHERE c.side = 'clinical' AND a.side = 'billing'
  AND c.member_id IN (SELECT patient_id FROM patient_identity_resolution WHERE outcome = 'exception')
GROUP BY c.member_id, a.member_id, c.size, a.size
HAVING similarity >= 0.6
