-- uses: patient_activity_report
SELECT CASE grouping(region_operations, practice, facility)
           WHEN 0 THEN 'facility' WHEN 1 THEN 'practice' WHEN 3 THEN 'region' ELSE 'total' END AS rollup_level,
       region_operations, practice, facility, coalesce(sum(COLUMNS('_cnt$')), 0)::BIGINT
FROM patient_activity_report
GROUP BY ROLLUP (region_operations, practice, facility)
