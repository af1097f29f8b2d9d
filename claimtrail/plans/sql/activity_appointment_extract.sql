-- uses: countable_appointments
SELECT * FROM countable_appointments WHERE status_category <> 'SEEN' OR appt_date <= DATE '2025-08-19'
