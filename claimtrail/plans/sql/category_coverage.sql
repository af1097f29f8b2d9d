-- uses: incremental_order_load, scored_order_matches
SELECT dme_category, count(*) AS order_count,
       count(*) FILTER (order_id IN (SELECT order_id FROM scored_order_matches)) AS claims_found
FROM incremental_order_load
GROUP BY dme_category
