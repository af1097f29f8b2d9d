-- uses: described_lines
SELECT now AS patients_with_current_codes, expanded AS patients_with_expanded_codes,
       expanded - now AS additional_patients,
       (20000 * (expanded - now) + now) // nullif(2 * now, 0) / 100 AS pct_increase
FROM (
    SELECT count(DISTINCT upper(rtrim(patient_number))) FILTER (is_current) AS now,
           count(DISTINCT upper(rtrim(patient_number))) FILTER (is_current OR is_addition) AS expanded
    FROM described_lines
    WHERE claim_id IS NOT NULL AND service_date > DATE '2024-08-19')
