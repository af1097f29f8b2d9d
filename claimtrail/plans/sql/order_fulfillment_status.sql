-- uses: distinct_orders, window_lines
SELECT order_number, order_day, patient_id, facility_id,
       count(*) FILTER (upper(rtrim(line_status)) = 'PAID') AS paid_lines,
       count(*) FILTER (upper(rtrim(line_status)) IN ('PENDING', 'UNDER REVIEW')) AS pending_lines,
       count(*) FILTER (upper(rtrim(line_status)) = 'DENIED') AS denied_lines,
       CASE WHEN paid_lines > 0 THEN 'filled' WHEN pending_lines > 0 THEN 'pending' WHEN denied_lines > 0 THEN 'denied'
            WHEN order_day >= DATE '2025-02-20' THEN 'pending' ELSE 'not_filled' END AS fulfillment_status
FROM distinct_orders
LEFT JOIN window_lines USING (order_number)
GROUP BY order_number, order_day, patient_id, facility_id
