-- uses: equipment_claim_lines, distinct_orders
WITH claims AS (
    SELECT claim_id, link_key, min(service_date) AS claim_date, count(*) AS line_count,
           coalesce(sum(total_fee), 0)::DECIMAL(29, 4) AS billed_fee
    FROM equipment_claim_lines WHERE claim_id <> '' GROUP BY ALL
)
SELECT c.*, order_number, order_day,
       CASE WHEN c.link_key IS NULL THEN 'unlinkable' WHEN order_day IS NULL THEN 'no_order'
            WHEN order_day > claim_date THEN 'billed_before_order' ELSE 'outside_window' END AS finding
FROM claims c LEFT JOIN distinct_orders o ON o.link_key = c.link_key
WHERE claim_date > DATE '2024-08-19'
WINDOW claim AS (PARTITION BY claim_id, c.link_key)
QUALIFY bool_or(claim_date - order_day BETWEEN 0 AND 180) OVER claim IS NOT TRUE
    AND row_number() OVER (claim ORDER BY abs(claim_date - order_day), order_day, order_number) = 1
