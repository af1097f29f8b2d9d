-- One extract row per order number.
-- uses: order_extract
SELECT * FROM order_extract
WHERE order_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_number
    ORDER BY order_day, patient_id NULLS LAST, facility_id NULLS LAST, provider_name NULLS LAST) = 1
