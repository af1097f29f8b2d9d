-- uses: equipment_order_rows
SELECT DISTINCT * EXCLUDE (order_day) FROM equipment_order_rows WHERE order_day IS NULL
