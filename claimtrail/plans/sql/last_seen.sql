-- uses: activity_appointment_extract
SELECT * EXCLUDE (appointment_id, appt_date, status_category), appt_date AS last_appt
FROM activity_appointment_extract
WHERE status_category = 'SEEN'
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY appt_date DESC, appointment_id DESC) = 1
