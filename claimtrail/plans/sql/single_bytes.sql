-- DuckDB counts edits in bytes, so two texts are first respelled in these one-byte characters.
SELECT string_agg(chr(code::INT), '' ORDER BY code) AS bytes FROM range(1, 128) AS codes (code)
