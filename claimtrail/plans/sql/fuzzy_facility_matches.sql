-- uses: ordering_facilities, billing_facilities, facility_mapping_audit, single_bytes
WITH same_state AS (
    SELECT facility_id, location_key, location_name, dme_claim_count,
           upper(trim(facility_name)) AS ours, upper(trim(location_name)) AS theirs,
           array_to_string(list_sort(list_distinct(string_split(ours || theirs, ''))), '') AS letters
    FROM ordering_facilities
    JOIN billing_facilities ON upper(rtrim(facility_state)) = upper(rtrim(location_state))
), near AS (
    SELECT *, levenshtein(translate(ours, letters, bytes), translate(theirs, letters, bytes))::INT AS edits
    FROM same_state, single_bytes
    WHERE edits <= 2
)
SELECT facility_id, facility_name, location_key, location_name, edits
FROM ordering_facilities
ANTI JOIN facility_mapping_audit USING (facility_id)
LEFT JOIN near USING (facility_id)
QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY edits, dme_claim_count DESC, location_key) = 1
