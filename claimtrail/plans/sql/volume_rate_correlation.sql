-- uses: facility_match_rates
SELECT count(*) AS facilities,
       CASE WHEN count(DISTINCT total_orders) > 1 AND count(DISTINCT match_rate_pct) > 1
            THEN corr(total_orders, match_rate_pct) END AS correlation
FROM facility_match_rates
