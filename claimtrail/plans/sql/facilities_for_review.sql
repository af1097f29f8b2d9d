-- uses: facility_match_rates
SELECT * EXCLUDE (for_review) FROM facility_match_rates ORDER BY review_rank LIMIT 10
