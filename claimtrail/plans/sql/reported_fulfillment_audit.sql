-- uses: linked_details, first_claim_per_order
SELECT *,
       CASE WHEN reported_filled AND matched_orders = 0 THEN 'overstated'
            WHEN NOT reported_filled AND matched_orders > 0 THEN 'understated'
            WHEN reported_filled AND matched_orders < total_orders THEN 'partly_filled'
            ELSE 'agrees' END AS verdict
FROM (
    SELECT d.link_key, d.cpt_product IS NOT NULL AS reported_filled,
           count(f.order_number) AS total_orders, count(f.transaction_id) AS matched_orders
    FROM linked_details d
    LEFT JOIN first_claim_per_order f ON f.link_key = d.link_key AND f.order_day > DATE '2024-08-19'
    WHERE d.link_key IS NOT NULL
    GROUP BY ALL)
