-- Two years of visits and bookings of patients in care at active practices.
-- uses: kept_appointments
SELECT appointment_id, person_id, appt_date, status_category, region_operations, company, practice,
       location_name AS facility, provider_name AS scheduled_provider, patient_name AS patient, patient_number,
       encounter_type AS encounter_code, encounter_type_name AS encounter_name
FROM kept_appointments
WHERE appt_date >= DATE '2023-08-19' AND practice_active
  AND status_category IN ('SCHEDULED', 'CONFIRMED', 'SEEN')
  AND upper(rtrim(appt_status)) NOT IN ('PRN', 'DISCHARGED')
  AND upper(rtrim(encounter_type)) NOT IN ('ANC', 'NA', '<NO VALUE PROVIDED>')
  AND upper(rtrim(is_discharged)) = 'NO' AND upper(rtrim(discharge_reason)) <> '<INACTIVE>'
