-- uses: incremental_order_load
WITH mended AS (
    SELECT r.record_id, order_id, broken_rules, coalesce(r.updated_ts, r.load_ts) AS version_ts,
           coalesce(r.order_ts, CASE WHEN regexp_full_match(order_date, '\d\d/\d\d/\d{4}') AND order_date NOT LIKE '%0000'
                                     THEN try_strptime(order_date, '%m/%d/%Y') END) AS new_ts,
           CASE upper(rtrim(r.order_status)) WHEN 'SENT' THEN 'Sent_to_Vendor' WHEN 'FULFILLED' THEN 'Delivered'
                ELSE status END AS new_status,
           c.updated_ts AS current_ts, c.record_id AS current_id
    FROM checked_feed_records r LEFT JOIN incremental_order_load c USING (order_id)
    WHERE len(broken_rules) > 0
), judged AS (
    SELECT *, list_filter(broken_rules, lambda rule: CASE
               WHEN rule = 'bad_order_date' THEN new_ts IS NULL
               WHEN rule = 'bad_order_status' THEN new_status IS NULL
               WHEN rule IN ('missing_patient_id', 'missing_mrn', 'missing_facility_id', 'missing_provider_id',
                             'missing_order_type', 'missing_dme_category', 'missing_hcpcs_code') THEN current_id IS NULL
               ELSE true END) AS remaining_rules
    FROM mended
), sorted_out AS (
    SELECT *, len(remaining_rules) = 0 AS released FROM judged
)
SELECT record_id, order_id, broken_rules, remaining_rules,
       if(released, new_ts, NULL) AS order_ts, if(released, new_status, NULL) AS order_status,
       CASE WHEN NOT released THEN 'held'
            WHEN row_number() OVER (PARTITION BY order_id, released ORDER BY version_ts DESC, record_id DESC) = 1
             AND (current_id IS NULL OR (version_ts, record_id) > (current_ts, current_id)) THEN 'current'
            ELSE 'superseded' END AS outcome
FROM sorted_out
