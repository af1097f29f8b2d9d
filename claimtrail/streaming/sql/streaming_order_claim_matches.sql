-- uses: order_claim_pairs
SELECT DISTINCT order_number, order_day, transaction_id, link_key, service_date, days_to_claim
FROM order_claim_pairs
WHERE order_number IS NOT NULL AND has_claim = 1
