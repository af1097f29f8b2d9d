-- uses: equipment_claim_lines
SELECT *, row_number() OVER (PARTITION BY location_key ORDER BY denied_fee DESC, claim_id)::INT AS location_rank
FROM (
    SELECT claim_id, last(location_key ORDER BY transaction_id) AS location_key, count(*) AS denied_lines,
           coalesce(sum(total_fee), 0)::DECIMAL(29, 4) AS denied_fee,
           last(denial_reason ORDER BY transaction_id) AS denial_reason,
           last(appeal_status ORDER BY transaction_id) AS appeal_status,
           (DATE '2025-08-19' - min(service_date))::INT AS age_days
    FROM equipment_claim_lines
    WHERE upper(rtrim(transaction_type)) = 'CHARGE' AND upper(rtrim(line_status)) = 'DENIED' AND claim_id <> ''
      AND claim_id NOT IN (SELECT claim_id FROM equipment_claim_lines GROUP BY 1 HAVING sum(net_payments) > 0)
    GROUP BY claim_id)
