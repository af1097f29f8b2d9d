-- The patient records of both systems, with their identifiers in comparable form.
WITH records AS (
    SELECT 'clinical' AS side, patient_id AS member_id, * FROM patient
    UNION ALL BY NAME
    SELECT 'billing' AS side, patient_key AS member_id, patient_number AS mrn, * FROM dim_patient
), cleaned AS (
    SELECT side, member_id, person_id, date_of_birth,
           nullif(upper(trim(COLUMNS('^(mrn|ssn|first_name|last_name)$'))), '')
    FROM records
)
SELECT *, first_name || ' ' || last_name AS full_name FROM cleaned
