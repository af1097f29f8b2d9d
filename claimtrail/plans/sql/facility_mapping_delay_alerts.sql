-- uses: equipment_order_rows
WITH waits AS (
    SELECT facility_id,
           mapping_active IS TRUE AND mapped_location_key IS NOT NULL AND mapped_date IS NOT NULL AS is_mapped,
           if(is_mapped, mapped_date, DATE '2025-08-19') AS wait_end
    FROM facility
)
SELECT facility_id, min(order_day) AS first_order_day, is_mapped, (wait_end - first_order_day)::INT AS days_unmapped,
       count(DISTINCT order_number) FILTER (order_day < wait_end) AS orders_while_unmapped
FROM equipment_order_rows
JOIN waits USING (facility_id)
GROUP BY facility_id, is_mapped, wait_end
HAVING days_unmapped > 30
