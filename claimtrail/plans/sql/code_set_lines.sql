-- uses: described_lines, governed_claim_lines
-- Each line once for every code set that it belongs to.
SELECT 'current' AS code_set, * FROM described_lines WHERE is_current
UNION ALL
SELECT 'expanded', * FROM described_lines WHERE is_current OR is_addition
UNION ALL
SELECT 'governed', * FROM described_lines SEMI JOIN governed_claim_lines USING (transaction_id)
