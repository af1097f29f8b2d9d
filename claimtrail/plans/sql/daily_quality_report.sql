-- uses: checked_current_orders
WITH counts AS (
    SELECT count(*) AS orders, count(*) FILTER (patient_mapped) AS "Patient_Match_Rate",
           count(*) FILTER (facility_mapped) AS "Facility_Match_Rate",
           count(*) FILTER (code_included) AS "HCPCS_Coverage_Rate"
    FROM checked_current_orders
    WHERE load_ts >= TIMESTAMP '2025-08-19'
)
SELECT DATE '2025-08-19' AS metric_date, metric_name,
       (20000 * passed + orders) // nullif(2 * orders, 0) / 100 AS metric_value
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (orders)) INTO NAME metric_name VALUE passed)
