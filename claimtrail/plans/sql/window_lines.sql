-- Each order with every claim line of its window.
-- uses: distinct_orders, equipment_claim_lines
SELECT o.order_number, (l.service_date - o.order_day)::INT AS days_to_claim, l.*
FROM distinct_orders o
JOIN equipment_claim_lines l ON l.link_key = o.link_key AND l.service_date - o.order_day BETWEEN 0 AND 180
