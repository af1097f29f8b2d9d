-- uses: ordering_facilities, facility_mapping_audit
WITH confident AS (
    SELECT facility_id, list(location_key ORDER BY dme_claim_count DESC, location_key) AS locations
    FROM facility_mapping_audit WHERE mapping_confidence = 'High' GROUP BY facility_id
), sites AS (
    SELECT *, mapping_active IS TRUE AND mapped_location_key IS NOT NULL AS is_mapped
    FROM facility LEFT JOIN confident USING (facility_id)
)
SELECT facility_id, if(is_mapped, mapped_location_key, locations[1]) AS location_key,
       CASE WHEN is_mapped THEN mapped_date WHEN locations IS NOT NULL THEN DATE '2025-08-19' END AS mapped_date,
       CASE WHEN is_mapped AND NOT list_contains(locations, mapped_location_key) THEN 'conflict'
            WHEN is_mapped THEN 'kept'
            WHEN locations IS NOT NULL THEN 'added'
            WHEN facility_id IN (SELECT facility_id FROM facility_mapping_audit) THEN 'review'
            WHEN facility_id IN (SELECT facility_id FROM ordering_facilities) THEN 'exception'
            ELSE 'dormant' END AS action
FROM sites
