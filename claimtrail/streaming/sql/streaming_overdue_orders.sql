-- uses: incremental_order_load
SELECT order_id, order_status, facility_id, vendor_id, expected_delivery_ts,
       (clock::DATE - expected_delivery_ts::DATE)::INT AS days_overdue
FROM incremental_order_load, (SELECT max(load_ts) AS clock FROM order_feed)
WHERE order_status IN ('Placed', 'Sent_to_Vendor', 'In_Progress') AND expected_delivery_ts < clock
