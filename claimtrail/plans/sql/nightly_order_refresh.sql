-- uses: order_staging_load, incremental_order_load
WITH previous AS (
    SELECT * FROM order_staging_load
    WHERE load_ts < TIMESTAMP '2025-08-19'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC, record_id DESC) = 1
), same_content AS (
    SELECT * EXCLUDE (record_id, updated_ts, load_ts, source_file) FROM previous
    INTERSECT
    SELECT * EXCLUDE (record_id, updated_ts, load_ts, source_file) FROM incremental_order_load
)
SELECT order_id,
       CASE WHEN p.record_id IS NULL THEN 'inserted' WHEN p.record_id = c.record_id THEN 'unchanged'
            WHEN order_id IN (SELECT order_id FROM same_content) THEN 'resent' ELSE 'updated' END AS action,
       c.record_id, c.order_status, p.record_id AS previous_record_id, p.order_status AS previous_status
FROM incremental_order_load c
LEFT JOIN previous p USING (order_id)
