-- uses: ordering_facilities, billing_facilities
SELECT facility_id, facility_name, facility_state, dme_order_count,
       location_key, location_name, location_state, dme_claim_count,
       CASE WHEN upper(trim(facility_name)) = upper(trim(location_name)) THEN 'High'
            WHEN contains(upper(facility_name), upper(location_name))
              OR contains(upper(location_name), upper(facility_name)) THEN 'Medium' END AS mapping_confidence,
       least(dme_order_count, dme_claim_count) AS potential_matches
FROM ordering_facilities
JOIN billing_facilities ON upper(rtrim(facility_state)) = upper(rtrim(location_state))
WHERE mapping_confidence IS NOT NULL
