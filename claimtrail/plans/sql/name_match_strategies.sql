-- uses: ordering_facilities, billing_facilities
WITH pairs AS (
    SELECT facility_name AS ours, location_name AS theirs,
           upper(rtrim(facility_state)) = upper(rtrim(location_state)) AS same_state
    FROM (SELECT DISTINCT facility_name, facility_state, dme_order_count FROM ordering_facilities)
    FULL JOIN (SELECT DISTINCT location_name, location_state, dme_claim_count FROM billing_facilities) ON true
)
SELECT count(coalesce(ours, theirs)) AS total_combinations,
       count(*) FILTER (ours = theirs) AS exact_matches,
       count(*) FILTER (upper(rtrim(ours)) = upper(rtrim(theirs))) AS case_insensitive_matches,
       count(*) FILTER (upper(trim(ours)) = upper(trim(theirs))) AS trimmed_matches,
       count(*) FILTER (contains(upper(ours), upper(theirs)) OR contains(upper(theirs), upper(ours)))
           AS partial_matches,
       count(*) FILTER (ours = theirs AND same_state) AS exact_with_state,
       count(*) FILTER (upper(trim(ours)) = upper(trim(theirs)) AND same_state) AS trimmed_with_state
FROM pairs
