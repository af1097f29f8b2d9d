-- The latest decision by staff on each pair of a known chart and a known billing record.
SELECT * FROM patient_crosswalk SEMI JOIN patient USING (patient_id) SEMI JOIN dim_patient USING (patient_key)
WHERE upper(rtrim(match_method)) = 'MANUAL'
QUALIFY row_number() OVER (PARTITION BY patient_id, patient_key ORDER BY updated_ts DESC, crosswalk_id DESC) = 1
