-- uses: distinct_orders, equipment_claim_lines, facility_crosswalk_refresh
WITH verdicts AS (
    SELECT order_number,
           bool_or(upper(trim(o.facility_name)) = upper(trim(l.location_name))) IS TRUE AS by_name,
           bool_or(f.mapping_active AND f.mapped_location_key = l.location_key) IS TRUE AS by_stored,
           bool_or(r.location_key = l.location_key) IS TRUE AS by_refreshed
    FROM distinct_orders o
    LEFT JOIN facility f USING (facility_id)
    LEFT JOIN facility_crosswalk_refresh r USING (facility_id)
    LEFT JOIN equipment_claim_lines l
      ON upper(rtrim(l.patient_number)) = nullif(upper(rtrim(o.mrn)), '') AND service_date - order_day BETWEEN 0 AND 180
    GROUP BY order_number
), outcomes AS (
    SELECT *, CASE strategy WHEN 'facility_name' THEN by_name WHEN 'stored_crosswalk' THEN by_stored
                   ELSE by_refreshed END AS hit
    FROM unnest(['facility_name', 'stored_crosswalk', 'refreshed_crosswalk']) AS listed (strategy)
    LEFT JOIN verdicts ON true
)
SELECT strategy, count(order_number) AS total_orders, count(*) FILTER (hit) AS matched_orders,
       count(*) FILTER (hit AND NOT by_name) AS gained_orders, count(*) FILTER (by_name AND NOT hit) AS lost_orders,
       (20000 * matched_orders + total_orders) // nullif(2 * total_orders, 0) / 100 AS match_rate_pct
FROM outcomes
GROUP BY strategy
