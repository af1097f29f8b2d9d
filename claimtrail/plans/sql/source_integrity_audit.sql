WITH links (table_name, column_name, value, target) AS (
    SELECT 'order_log', 'patient_id', f.patient_id, d.patient_id
    FROM order_log f LEFT JOIN patient d USING (patient_id)
    UNION ALL SELECT 'order_log', 'facility_id', f.facility_id, d.facility_id
    FROM order_log f LEFT JOIN facility d USING (facility_id)
    UNION ALL SELECT 'fact_transactions', 'patient_key', f.patient_key, d.patient_key
    FROM fact_transactions f LEFT JOIN dim_patient d USING (patient_key)
    UNION ALL SELECT 'fact_transactions', 'location_key', f.location_key, d.location_key
    FROM fact_transactions f LEFT JOIN dim_location d USING (location_key)
    UNION ALL SELECT 'fact_transactions', 'procedure_key', f.procedure_key, d.procedure_key
    FROM fact_transactions f LEFT JOIN dim_procedure d USING (procedure_key)
    UNION ALL SELECT 'fact_appointments', 'patient_key', f.patient_key, d.patient_key
    FROM fact_appointments f LEFT JOIN dim_patient d USING (patient_key)
    UNION ALL SELECT 'fact_appointments', 'location_key', f.location_key, d.location_key
    FROM fact_appointments f LEFT JOIN dim_location d USING (location_key)
), listed (table_name, column_name) AS (VALUES
    ('order_log', 'patient_id'), ('order_log', 'facility_id'), ('fact_transactions', 'patient_key'),
    ('fact_transactions', 'location_key'), ('fact_transactions', 'procedure_key'),
    ('fact_appointments', 'patient_key'), ('fact_appointments', 'location_key')
)
SELECT table_name, column_name, count(links.table_name) AS total_rows, total_rows - count(value) AS null_rows,
       count(value) - count(target) AS orphan_rows, count(DISTINCT value) - count(DISTINCT target) AS orphan_keys
FROM listed
LEFT JOIN links USING (table_name, column_name)
GROUP BY table_name, column_name
