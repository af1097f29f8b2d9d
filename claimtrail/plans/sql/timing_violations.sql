-- uses: incremental_order_load, scored_order_matches
SELECT order_id, o.order_ts, facility_id, o.dme_category, o.hcpcs_code, count(*) AS premature_matches
FROM incremental_order_load o
JOIN scored_order_matches USING (order_id)
WHERE service_date::TIMESTAMP < o.order_ts
GROUP BY ALL
