-- Each feed record once, with its conformed values and the rules that it breaks.
WITH conformed AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                 AND order_date NOT LIKE '0000%' THEN try_cast(order_date AS TIMESTAMP) END AS order_ts,
           CASE WHEN regexp_full_match(quantity, '[0-9]{1,9}') THEN nullif(try_cast(quantity AS INT), 0) END AS units,
           list_filter(['Placed', 'Sent_to_Vendor', 'In_Progress', 'Delivered', 'Cancelled', 'Denied'],
                       lambda allowed: upper(allowed) = upper(rtrim(order_status)))[1] AS status,
           list_filter(['Rental', 'Purchase'],
                       lambda allowed: upper(allowed) = upper(rtrim(rental_or_purchase)))[1] AS terms
    FROM order_feed
)
SELECT *, list_sort(list_distinct([
    CASE WHEN order_id IS NULL THEN 'missing_order_id' END,
    CASE WHEN patient_id IS NULL THEN 'missing_patient_id' END,
    CASE WHEN mrn IS NULL THEN 'missing_mrn' END,
    CASE WHEN facility_id IS NULL THEN 'missing_facility_id' END,
    CASE WHEN provider_id IS NULL THEN 'missing_provider_id' END,
    CASE WHEN order_type IS NULL THEN 'missing_order_type' END,
    CASE WHEN dme_category IS NULL THEN 'missing_dme_category' END,
    CASE WHEN hcpcs_code IS NULL THEN 'missing_hcpcs_code' END,
    CASE WHEN auth_required IS NULL THEN 'missing_auth_required' END,
    CASE WHEN order_date IS NULL THEN 'missing_order_date' WHEN order_ts IS NULL THEN 'bad_order_date' END,
    CASE WHEN quantity IS NULL THEN 'missing_quantity' WHEN units IS NULL THEN 'bad_quantity' END,
    CASE WHEN order_status IS NULL THEN 'missing_order_status' WHEN status IS NULL THEN 'bad_order_status' END,
    CASE WHEN rental_or_purchase IS NULL THEN 'missing_rental_or_purchase'
         WHEN terms IS NULL THEN 'bad_rental_or_purchase' END])) AS broken_rules
FROM conformed
