-- uses: ordering_facilities, facility_mapping_audit
SELECT facility_id, facility_name, facility_state, dme_order_count, unique_patients,
       (SELECT first(location_name ORDER BY dme_claim_count DESC, location_key)
        FROM facility_mapping_audit p WHERE p.facility_id = o.facility_id) AS potential_match,
       (20000 * dme_order_count + sum(dme_order_count) OVER ()) // nullif(2 * sum(dme_order_count) OVER (), 0) / 100
           AS pct_of_total_orders
FROM ordering_facilities o
WHERE facility_id NOT IN (SELECT facility_id FROM facility_mapping_audit WHERE mapping_confidence = 'High')
