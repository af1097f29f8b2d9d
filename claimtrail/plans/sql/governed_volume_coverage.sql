-- uses: described_lines, governed_claim_lines
WITH judged AS (
    SELECT unnest([left(code, 1), 'all']) AS code_prefix, code,
           CASE WHEN transaction_id IN (SELECT transaction_id FROM governed_claim_lines) THEN 'captured'
                WHEN code NOT IN (SELECT upper(rtrim(hcpcs_code)) FROM code_reference) THEN 'unlisted'
                WHEN EXISTS (FROM code_reference WHERE upper(rtrim(hcpcs_code)) = code AND NOT include_in_analysis
                             AND service_date BETWEEN effective_date AND coalesce(expiration_date, service_date))
                THEN 'excluded' ELSE 'out_of_period' END AS verdict
    FROM described_lines
    WHERE claim_id IS NOT NULL AND service_date > DATE '2024-08-19' AND (is_current OR is_excluded)
)
SELECT code_prefix, count(code) AS line_count, count(*) FILTER (verdict = 'captured') AS captured_lines,
       count(*) FILTER (verdict = 'unlisted') AS unlisted_lines, count(*) FILTER (verdict = 'excluded') AS excluded_lines,
       count(*) FILTER (verdict = 'out_of_period') AS out_of_period_lines, count(DISTINCT code) AS code_count,
       count(DISTINCT code) FILTER (verdict = 'captured') AS captured_codes,
       (20000 * captured_lines + line_count) // nullif(2 * line_count, 0) / 100 AS line_coverage_pct,
       (20000 * captured_codes + code_count) // nullif(2 * code_count, 0) / 100 AS code_coverage_pct,
       (line_coverage_pct >= 95) IS TRUE AS meets_target
FROM (VALUES ('A'), ('B'), ('E'), ('K'), ('L'), ('all')) AS prefixes (code_prefix)
LEFT JOIN judged USING (code_prefix)
GROUP BY code_prefix
