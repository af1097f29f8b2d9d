-- uses: equipment_order_rows
SELECT facility_id, facility_name, facility_state, address1, city, zip_code,
       count(DISTINCT order_number) AS dme_order_count, count(DISTINCT patient_id) AS unique_patients,
       min(order_date) AS earliest_order, max(order_date) AS latest_order
FROM equipment_order_rows
JOIN facility USING (facility_id)
WHERE order_day > DATE '2024-08-19'
GROUP BY ALL
