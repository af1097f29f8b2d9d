-- uses: distinct_orders, claim_extract
WITH RECURSIVE claims AS (
    SELECT link_key, {'served': min(service_date), 'id': claim_id} AS claim
    FROM claim_extract WHERE claim_id <> '' GROUP BY link_key, claim_id
), choosers AS (
    SELECT order_number, link_key, order_day,
           row_number() OVER (PARTITION BY link_key ORDER BY order_day, order_number) AS turn
    FROM distinct_orders
), turns (link_key, turn, free, taken) AS (
    SELECT link_key, 0::BIGINT, list(claim ORDER BY claim), NULL::STRUCT(served DATE, id VARCHAR)
    FROM claims GROUP BY link_key
    UNION ALL
    SELECT c.link_key, c.turn, list_filter(free, lambda claim: claim IS DISTINCT FROM taken) AS still_free,
           list_filter(still_free, lambda claim: claim.served - order_day BETWEEN 0 AND 180)[1]
    FROM turns t JOIN choosers c ON c.link_key = t.link_key AND c.turn = t.turn + 1
)
SELECT order_number, link_key, order_day, taken.id AS claim_id, taken.served AS claim_date,
       (taken.served - order_day)::INT AS days_to_claim
FROM choosers
LEFT JOIN turns USING (link_key, turn)
