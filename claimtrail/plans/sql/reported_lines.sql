-- The claim lines that count for the fulfillment details report.
-- uses: equipment_claim_lines
SELECT * FROM equipment_claim_lines
WHERE service_date >= DATE '2024-08-19' AND contains(upper(is_deceased), 'NOT') AND region_active
