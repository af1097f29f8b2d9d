-- uses: order_staging_load
WITH stays AS (
    SELECT * FROM order_staging_load
    QUALIFY order_status IS DISTINCT FROM lag(order_status) OVER (PARTITION BY order_id ORDER BY updated_ts, record_id)
), steps AS (
    SELECT order_status AS from_status, lead(order_status) OVER history AS to_status,
           (epoch_us(lead(updated_ts) OVER history) - epoch_us(updated_ts)) / 3.6e9 AS duration
    FROM stays
    WINDOW history AS (PARTITION BY order_id ORDER BY updated_ts, record_id)
)
SELECT from_status, to_status, count(*) AS moves, avg(duration) AS avg_hours,
       quantile_cont(duration, 0.5) AS median_hours, quantile_cont(duration, 0.9) AS p90_hours
FROM steps
WHERE to_status IS NOT NULL
GROUP BY ALL
