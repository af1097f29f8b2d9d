-- uses: linked_details
SELECT * EXCLUDE (link_key) FROM linked_details
