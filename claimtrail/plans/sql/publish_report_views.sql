-- uses: fulfillment_details_report, fulfillment_summary_report, no_auth_appointments_report, patient_activity_report
WITH filled AS (
    SELECT 'fulfillment_details_report' AS view_name, count(*) AS row_count, count(COLUMNS(*))
    FROM fulfillment_details_report
    UNION ALL BY NAME
    SELECT 'fulfillment_summary_report' AS view_name, count(*) AS row_count, count(COLUMNS(*))
    FROM fulfillment_summary_report
    UNION ALL BY NAME
    SELECT 'no_auth_appointments_report' AS view_name, count(*) AS row_count, count(COLUMNS(*))
    FROM no_auth_appointments_report
    UNION ALL BY NAME
    SELECT 'patient_activity_report' AS view_name, count(*) AS row_count, count(COLUMNS(*))
    FROM patient_activity_report
)
SELECT view_name, column_name, row_count, row_count - value_count AS null_count
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (view_name, row_count)) INTO NAME column_name VALUE value_count)
