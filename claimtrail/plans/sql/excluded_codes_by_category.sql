-- uses: excluded_code_volume
SELECT *, (20000 * claim_count + sum(claim_count) OVER ()) // (2 * sum(claim_count) OVER ()) / 100
          AS pct_of_excluded_volume
FROM (
    SELECT dme_category, count(DISTINCT procedure_code) AS code_count, sum(claim_count)::BIGINT AS claim_count
    FROM excluded_code_volume GROUP BY dme_category)
