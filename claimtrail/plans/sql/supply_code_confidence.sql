-- uses: code_coverage_analysis
SELECT CASE WHEN regexp_full_match(procedure_code, 'A703[0-9]|A704[456]|A460[4568]|A461[1-9]|A4620')
                THEN 'High Confidence DME'
            WHEN regexp_matches(upper(procedure_description), 'CPAP|MASK|TUBING|FILTER|BATTERY')
                THEN 'Likely DME Supply'
            ELSE 'Review Required' END AS dme_confidence,
       count(*) AS code_count, sum(claim_count)::BIGINT AS total_claims, sum(unique_patients)::BIGINT AS total_patients
FROM code_coverage_analysis
WHERE procedure_code LIKE 'A%'
GROUP BY 1
