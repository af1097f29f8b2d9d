-- uses: equipment_claim_lines
SELECT denial_category, denial_reason, appeal_status, auth_status, count(*) AS line_count,
       count(DISTINCT claim_id) AS claim_count, coalesce(sum(total_fee), 0)::DECIMAL(29, 4) AS denied_fee
FROM equipment_claim_lines
WHERE upper(rtrim(line_status)) = 'DENIED'
GROUP BY ALL
