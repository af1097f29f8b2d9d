-- uses: code_coverage_analysis
-- The kinds of equipment with their keywords, in order of precedence.
WITH kinds (precedence, keywords, label) AS (VALUES
    (1, 'WHEELCHAIR', 'Wheelchair'),
    (2, 'CPAP|SLEEP', 'Sleep Equipment'),
    (3, 'OXYGEN|CONCENTRATOR', 'Oxygen Equipment'),
    (4, 'WALKER|CANE', 'Mobility Aids'),
    (5, 'MASK|TUBING', 'DME Supplies'),
    (6, 'BATTERY|CHARGER', 'DME Accessories')
), frequent AS (
    SELECT *, sum(claim_count) OVER () AS total,
           row_number() OVER (ORDER BY claim_count DESC, procedure_code, procedure_description NULLS LAST) AS place
    FROM code_coverage_analysis WHERE currently_included = 0 AND claim_count >= 10
)
SELECT procedure_code, procedure_description, claim_count, unique_patients,
       (20000 * claim_count + total) // (2 * total) / 100 AS pct_of_excluded_volume,
       coalesce((SELECT arg_min(label, precedence) FROM kinds
                 WHERE regexp_matches(upper(procedure_description), keywords)), 'Other/Unknown') AS dme_category,
       place::INT AS volume_rank, place <= 25 AS top_25
FROM frequent
