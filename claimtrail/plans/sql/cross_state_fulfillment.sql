-- uses: distinct_orders, window_lines, claim_extract
SELECT order_state, claim_state, count(*) AS order_count, count(DISTINCT patient_id) AS patient_count,
       avg(gap) AS avg_days
FROM (
    SELECT upper(rtrim(o.facility_state)) AS order_state, upper(rtrim(c.facility_state)) AS claim_state,
           patient_id, c.service_date - order_day AS gap
    FROM distinct_orders o
    JOIN claim_extract c ON upper(rtrim(c.patient_number)) = nullif(upper(rtrim(o.mrn)), '')
    WHERE order_number NOT IN (SELECT order_number FROM window_lines)
      AND order_state <> claim_state AND gap BETWEEN 0 AND 180
    QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY c.service_date, transaction_id) = 1)
GROUP BY ALL
