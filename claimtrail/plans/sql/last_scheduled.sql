-- uses: activity_appointment_extract
SELECT * EXCLUDE (appointment_id, appt_date, status_category)
FROM (
    SELECT *,
           max(appt_date) FILTER (appt_date <= DATE '2025-08-19') OVER (PARTITION BY person_id) AS last_sched_appt,
           min(appt_date) FILTER (appt_date > DATE '2025-08-19') OVER (PARTITION BY person_id) AS next_appt
    FROM activity_appointment_extract
    WHERE status_category <> 'SEEN')
WHERE appt_date = coalesce(last_sched_appt, next_appt)
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY appointment_id DESC) = 1
