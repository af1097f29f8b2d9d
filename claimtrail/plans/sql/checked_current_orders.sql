-- Each current order with its three mapping checks.
-- uses: checked_order_records, incremental_order_load
SELECT * FROM checked_order_records SEMI JOIN incremental_order_load USING (record_id)
