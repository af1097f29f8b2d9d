-- uses: equipment_order_rows
SELECT upper(rtrim(facility_state || '_' || mrn)) AS link_key,
       max(facility_state) AS facility_state,
       max(facility_name) AS facility_name,
       max(provider_name) AS provider_name,
       max(first_name || ' ' || last_name) AS patient_name,
       max(mrn) AS patient_number,
       max(preferred_phone_number) AS preferred_number,
       max(preferred_phone) AS phone_type,
       max(ok_to_leave_detailed_message) AS message_ok,
       max(order_number) AS order_number,
       max(order_name) AS order_name,
       max(order_date) AS order_date
FROM equipment_order_rows
LEFT JOIN patient USING (patient_id)
LEFT JOIN facility USING (facility_id)
WHERE order_day > DATE '2024-08-19'
GROUP BY 1
