-- uses: described_lines
SELECT code AS procedure_code, count(*) AS claim_count,
       CASE WHEN count(*) < 10 THEN 'Low' WHEN bool_or(is_addition) THEN 'High'
            WHEN left(code, 1) IN ('A', 'B') THEN 'Medium' ELSE 'Low' END AS priority,
       EXISTS (SELECT 1 FROM code_reference
               WHERE upper(rtrim(hcpcs_code)) = code AND include_in_analysis AND effective_date <= DATE '2025-08-19'
                 AND (expiration_date IS NULL OR expiration_date >= DATE '2025-08-19')) AS already_governed
FROM described_lines
WHERE claim_id IS NOT NULL AND service_date > DATE '2024-08-19' AND is_excluded
GROUP BY code
