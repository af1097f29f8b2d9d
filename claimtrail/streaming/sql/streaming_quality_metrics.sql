-- uses: checked_order_records
SELECT load_ts::DATE AS load_day, count(*) AS record_count,
       (20000 * count(*) FILTER (patient_mapped) + record_count) // (2 * record_count) / 100 AS patient_match_rate,
       (20000 * count(*) FILTER (facility_mapped) + record_count) // (2 * record_count) / 100 AS facility_match_rate,
       (20000 * count(*) FILTER (code_included) + record_count) // (2 * record_count) / 100 AS hcpcs_coverage_rate
FROM checked_order_records
GROUP BY 1
