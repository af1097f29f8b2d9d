-- uses: compared_people, single_bytes
-- Every pair of a chart and a billing record that a matching rule accepts.
WITH charts AS (
    SELECT *, member_id AS patient_id FROM compared_people WHERE side = 'clinical'
), accounts AS (
    SELECT *, member_id AS patient_key FROM compared_people WHERE side = 'billing'
), born_alike AS (
    SELECT patient_id, patient_key, c.full_name AS ours, a.full_name AS theirs,
           array_to_string(list_sort(list_distinct(string_split(ours || theirs, ''))), '') AS letters
    FROM charts c JOIN accounts a USING (date_of_birth)
), hits (precedence, method, confidence, patient_id, patient_key) AS (
    SELECT 1, 'Exact_MRN', 1.00, patient_id, patient_key FROM charts JOIN accounts USING (mrn)
    UNION ALL
    SELECT 2, 'DOB_Name', 0.80, patient_id, patient_key FROM charts JOIN accounts USING (date_of_birth, last_name)
    UNION ALL
    SELECT 3, 'SSN', 0.80, patient_id, patient_key
    FROM charts c JOIN accounts a ON replace(c.ssn, '-', '') = nullif(replace(a.ssn, '-', ''), '')
    UNION ALL
    SELECT 4, 'Fuzzy_Match', 0.50, patient_id, patient_key
    FROM born_alike, single_bytes
    WHERE levenshtein(translate(ours, letters, bytes), translate(theirs, letters, bytes)) <= 2
)
SELECT * FROM hits
