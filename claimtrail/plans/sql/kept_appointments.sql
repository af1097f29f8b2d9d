-- Appointments that weren't cancelled, for living patients in active regions.
SELECT * REPLACE (
    upper(rtrim(status_category)) AS status_category, source_system || '-' || patient_number AS patient_number)
FROM fact_appointments
JOIN dim_patient USING (patient_key)
JOIN dim_location USING (location_key)
WHERE cancel_reason_key <= 1 AND contains(upper(is_deceased), 'NOT') AND region_active
