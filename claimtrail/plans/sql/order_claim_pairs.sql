-- uses: order_extract, claim_extract
SELECT order_number, order_day, provider_name, o.facility_state, o.facility_name, o.link_key,
       transaction_id, service_date, procedure_code,
       (transaction_id IS NOT NULL)::INT AS has_claim, has_claim AS valid_timing,
       (service_date - order_day)::INT AS days_to_claim
FROM order_extract o
LEFT JOIN claim_extract c ON c.link_key = o.link_key AND service_date - order_day BETWEEN 0 AND 180
