-- uses: excluded_code_volume
SELECT * EXCLUDE (top_25) FROM excluded_code_volume ORDER BY volume_rank LIMIT 25
