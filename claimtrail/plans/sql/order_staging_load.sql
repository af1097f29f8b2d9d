-- uses: checked_feed_records
SELECT record_id, order_id, patient_id, mrn, facility_id, provider_id, order_type, dme_category,
       upper(rtrim(hcpcs_code)) AS hcpcs_code, product_description, order_ts, status AS order_status,
       units AS quantity, terms AS rental_or_purchase, rental_months, vendor_id, vendor_name, auth_required,
       auth_number, auth_status, auth_ts, diagnosis_code, clinical_notes, expected_delivery_ts, actual_delivery_ts,
       coalesce(updated_ts, load_ts) AS updated_ts, load_ts, source_file, false AS processed
FROM checked_feed_records
WHERE len(broken_rules) = 0
