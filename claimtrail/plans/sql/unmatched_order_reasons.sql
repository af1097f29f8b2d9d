-- uses: distinct_orders, window_lines, described_lines
WITH any_lines AS (
    SELECT * FROM described_lines WHERE claim_id IS NOT NULL AND service_date > DATE '2024-02-19'
), verdicts AS (
    SELECT order_number,
           CASE WHEN order_number IN (SELECT order_number FROM window_lines) THEN 'tracked'
                WHEN NOT EXISTS (SELECT 1 FROM dim_location
                                 WHERE upper(trim(location_name)) = upper(trim(facility_name))) THEN 'facility_mapping'
                WHEN NOT EXISTS (SELECT 1 FROM any_lines l WHERE l.link_key = o.link_key) THEN 'patient_matching'
                WHEN EXISTS (SELECT 1 FROM any_lines l WHERE l.link_key = o.link_key AND is_excluded
                             AND service_date - order_day BETWEEN 0 AND 180) THEN 'code_coverage'
                ELSE 'timing' END AS reason
    FROM distinct_orders o
), counts AS (
    SELECT reason, count(order_number) AS order_count, (SELECT count(*) FROM verdicts) AS total
    FROM (VALUES ('tracked'), ('facility_mapping'), ('patient_matching'), ('code_coverage'), ('timing')) AS r (reason)
    LEFT JOIN verdicts USING (reason)
    GROUP BY reason
)
SELECT reason, order_count, (20000 * order_count + total) // nullif(2 * total, 0) / 100 AS order_pct FROM counts
