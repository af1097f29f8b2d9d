-- uses: ordering_facilities, billing_facilities, unmatched_facilities
SELECT facility_id, facility_name, facility_state, dme_order_count,
       (20000 * dme_order_count + orders) // nullif(2 * orders, 0) / 100 AS pct_of_all_orders,
       CASE WHEN dme_order_count > 100 OR 20 * dme_order_count > orders THEN 'High'
            WHEN dme_order_count < 10 THEN 'Low' ELSE 'Medium' END AS impact,
       CASE WHEN potential_match IS NOT NULL THEN 'partial_name'
            WHEN upper(trim(facility_name)) IN (SELECT upper(trim(location_name)) FROM billing_facilities)
                THEN 'state_mismatch'
            ELSE 'no_counterpart' END AS issue
FROM unmatched_facilities, (SELECT sum(dme_order_count) AS orders FROM ordering_facilities)
