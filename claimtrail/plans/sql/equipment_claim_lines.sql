-- The equipment claim lines of the last 18 months, with all their columns.
-- uses: described_lines
SELECT * FROM described_lines WHERE claim_id IS NOT NULL AND service_date > DATE '2024-02-19' AND is_current
