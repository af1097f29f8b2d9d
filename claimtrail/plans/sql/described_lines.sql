-- Every transaction with its procedure, location and billing patient, and its place in the code sets.
SELECT *,
       upper(rtrim(procedure_code)) AS code,
       left(code, 1) IN ('E', 'L') AND code <> 'L8680' AS is_current,
       left(code, 1) IN ('A', 'B', 'K') AS is_excluded,
       regexp_full_match(code, 'A703[0-9]|A704[456]|A460[4568]')
           OR (code LIKE 'K%' AND contains(upper(procedure_description), 'WHEELCHAIR')) AS is_addition,
       upper(rtrim(location_state || '_' || patient_number)) AS link_key
FROM fact_transactions
LEFT JOIN dim_procedure USING (procedure_key)
LEFT JOIN dim_location USING (location_key)
LEFT JOIN dim_patient USING (patient_key)
