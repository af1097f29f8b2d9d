-- uses: equipment_order_rows
SELECT date_trunc('month', order_day)::DATE AS order_month, count(*) AS row_count,
       count(DISTINCT order_number) AS order_count, count(DISTINCT patient_id) AS patient_count,
       min(order_day) AS first_day, max(order_day) AS last_day
FROM (SELECT DISTINCT * FROM equipment_order_rows)
WHERE order_day IS NULL OR order_day BETWEEN DATE '2023-08-19' AND DATE '2025-08-19'
GROUP BY 1
