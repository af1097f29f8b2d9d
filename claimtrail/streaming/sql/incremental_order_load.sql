-- uses: order_staging_load
SELECT * FROM order_staging_load
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC, record_id DESC) = 1
