WITH RECURSIVE records (member, state, name, city, zip, mapped_to, order_rows, transaction_rows) AS (
    SELECT {'side': 'clinical', 'id': facility_id}, facility_state, facility_name, city, zip_code,
           if(mapping_active, mapped_location_key, NULL),
           (SELECT count(*) FROM order_log o WHERE o.facility_id = f.facility_id), 0
    FROM facility f
    UNION ALL
    SELECT {'side': 'billing', 'id': location_key}, location_state, location_name, location_city, location_zip, NULL,
           0, (SELECT count(*) FROM fact_transactions t WHERE t.location_key = l.location_key)
    FROM dim_location l
), cleaned AS (
    SELECT member, mapped_to, nullif(upper(trim(COLUMNS('^(state|name|city|zip)$'))), '') FROM records
), links AS (
    SELECT a.member AS near, b.member AS far
    FROM cleaned a, cleaned b
    WHERE (a.state = b.state AND (a.name = b.name OR (a.city = b.city AND left(a.zip, 5) = left(b.zip, 5))))
       OR (b.member.side = 'billing' AND a.mapped_to = b.member.id)
       OR (a.member.side = 'billing' AND b.mapped_to = a.member.id)
), reach (origin, member) AS (
    SELECT member, member FROM records
    UNION
    SELECT origin, far FROM reach JOIN links ON near = member
)
SELECT origin.side AS side, origin.id AS member_id, min(member).side AS master_side, min(member).id AS master_id,
       count(*) AS site_size, sum(order_rows)::BIGINT AS site_order_rows,
       sum(transaction_rows)::BIGINT AS site_transaction_rows
FROM reach
JOIN records USING (member)
GROUP BY origin
