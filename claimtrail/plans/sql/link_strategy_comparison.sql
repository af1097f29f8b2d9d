-- uses: distinct_orders, claim_extract
WITH links AS (
    SELECT 'state_mrn' AS strategy, order_number, service_date - order_day AS gap
    FROM distinct_orders JOIN claim_extract USING (link_key)
    UNION ALL
    SELECT 'normalized_mrn', order_number, service_date - order_day
    FROM distinct_orders JOIN claim_extract USING (mrn_normalized)
    WHERE mrn_normalized <> ''
    UNION ALL
    SELECT 'state_normalized_mrn', order_number, service_date - order_day
    FROM distinct_orders o JOIN claim_extract c USING (mrn_normalized)
    WHERE mrn_normalized <> '' AND upper(rtrim(o.facility_state)) = upper(rtrim(c.facility_state))
    UNION ALL
    SELECT 'crosswalk', order_number, service_date - order_day
    FROM distinct_orders
    JOIN patient_crosswalk x USING (patient_id)
    JOIN dim_patient b USING (patient_key)
    JOIN claim_extract USING (patient_key)
    WHERE is_active AND upper(rtrim(x.source_system)) = upper(rtrim(b.source_system))
), hits AS (
    SELECT DISTINCT strategy, order_number, bool_or(strategy = 'state_mrn') OVER (PARTITION BY order_number) AS had
    FROM links WHERE gap BETWEEN 0 AND 180
), counts AS (
    SELECT strategy, (SELECT count(*) FROM distinct_orders) AS total_orders,
           count(order_number) AS matched_orders, count(*) FILTER (NOT had) AS gained_orders
    FROM (VALUES ('state_mrn'), ('normalized_mrn'), ('state_normalized_mrn'), ('crosswalk')) AS listed (strategy)
    LEFT JOIN hits USING (strategy)
    GROUP BY strategy
)
SELECT *, (20000 * matched_orders + total_orders) // nullif(2 * total_orders, 0) / 100 AS match_rate_pct FROM counts
