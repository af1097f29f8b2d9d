-- uses: order_fulfillment_status
SELECT patient_id, first_name, last_name, preferred_phone_number,
       coalesce(upper(rtrim(ok_to_leave_detailed_message)) = 'YES', false) AS may_leave_message,
       count(*) FILTER (fulfillment_status = 'denied') AS denied_orders,
       count(*) FILTER (fulfillment_status = 'not_filled') AS not_filled_orders,
       min(order_day) AS oldest_order_day,
       list(order_number ORDER BY order_day, order_number) AS order_numbers
FROM order_fulfillment_status
JOIN patient USING (patient_id)
WHERE fulfillment_status IN ('denied', 'not_filled')
GROUP BY ALL
