-- uses: last_seen, last_scheduled
WITH people AS (
    SELECT v.*, b.last_sched_appt, b.next_appt FROM last_seen v LEFT JOIN last_scheduled b USING (person_id)
    UNION ALL BY NAME
    SELECT * FROM last_scheduled ANTI JOIN last_seen USING (person_id)
), classed AS (
    SELECT *, next_appt IS NULL AS unbooked,
           CASE WHEN last_appt IS NULL THEN 'unseen' WHEN last_appt >= DATE '2024-08-01' THEN 'recent'
                ELSE 'lapsed' END AS class
    FROM people
)
SELECT region_operations, company, practice, facility, scheduled_provider, patient, patient_number,
       encounter_code, encounter_name,
       strftime(last_appt, '%Y%m') AS last_appt_month, last_appt, next_appt,
       strftime(last_sched_appt, '%Y%m') AS last_sched_appt_month, last_sched_appt,
       (class = 'recent' AND unbooked)::INT AS recent_pat_no_appt_cnt,
       (class = 'lapsed' AND unbooked)::INT AS inactive_patient_cnt,
       (class = 'unseen' AND unbooked)::INT AS pat_never_seen_cnt,
       unbooked::INT AS tot_no_future_appt_cnt,
       (class = 'recent' OR NOT unbooked)::INT AS active_patient_cnt,
       1 AS total_patient_cnt,
       (class = 'recent')::INT AS total_recent_pat_cnt,
       (class = 'lapsed')::INT AS total_inactive_pat_cnt,
       (class = 'unseen')::INT AS total_pat_not_seen_cnt
FROM classed
