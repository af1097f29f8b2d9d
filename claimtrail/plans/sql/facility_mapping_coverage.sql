-- uses: ordering_facilities, facility_mapping_audit
WITH graded AS (
    SELECT dme_order_count,
           coalesce((SELECT min(mapping_confidence) FROM facility_mapping_audit p WHERE p.facility_id = o.facility_id),
                    'Unmapped') AS best_confidence
    FROM ordering_facilities o
), counts AS (
    SELECT best_confidence, count(dme_order_count) AS facility_count,
           coalesce(sum(dme_order_count), 0)::BIGINT AS order_count
    FROM (VALUES ('High'), ('Medium'), ('Unmapped')) AS levels (best_confidence)
    LEFT JOIN graded USING (best_confidence)
    GROUP BY best_confidence
)
SELECT counts.*,
       (20000 * facility_count + sites) // nullif(2 * sites, 0) / 100 AS facility_pct,
       (20000 * order_count + orders) // nullif(2 * orders, 0) / 100 AS order_pct
FROM counts, (SELECT sum(facility_count) AS sites, sum(order_count) AS orders FROM counts)
