-- uses: kept_appointments
SELECT region_operations, company, practice, location_name AS facility, provider_name AS scheduled_provider,
       if(is_other, 'Other', encounter_type) AS encounter_type_code,
       if(is_other, 'Other', encounter_type_name) AS encounter_type_name,
       patient_name AS patient, patient_number, appt_date
FROM (SELECT *, upper(rtrim(encounter_type)) NOT IN ('NP', 'FU', 'PROC') AS is_other FROM kept_appointments)
WHERE appt_date >= DATE '2021-08-19' AND status_category = 'SCHEDULED' AND no_auth_status
