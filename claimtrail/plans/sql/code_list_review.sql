-- uses: described_lines, incremental_order_load
WITH listed AS (
    SELECT upper(rtrim(hcpcs_code)) AS code, reference_id, effective_date,
           coalesce(expiration_date, DATE '9999-12-31') AS last_day
    FROM code_reference
), steps AS (
    SELECT a.code, a.effective_date - max(b.last_day) AS step
    FROM listed a
    LEFT JOIN listed b ON b.code = a.code AND (b.effective_date, b.reference_id) < (a.effective_date, a.reference_id)
    GROUP BY a.code, a.reference_id, a.effective_date
)
SELECT code AS hcpcs_code, coalesce(periods, 0) AS entries, coalesce(lines, 0) AS billed_lines,
       coalesce(orders, 0) AS order_count,
       list_sort(list_distinct([
           CASE WHEN least_step < 1 THEN 'overlapping_periods' END,
           CASE WHEN greatest_step > 1 THEN 'gap_between_periods' END,
           CASE WHEN periods IS NULL AND may_be_equipment THEN 'billed_but_unlisted' END,
           CASE WHEN periods IS NULL AND orders > 0 THEN 'ordered_but_unlisted' END])) AS broken_rules
FROM (SELECT code, count(*) AS periods, min(step) AS least_step, max(step) AS greatest_step FROM steps GROUP BY code)
FULL JOIN (SELECT code, count(*) AS lines, bool_or(is_current OR is_excluded) AS may_be_equipment FROM described_lines
           WHERE claim_id IS NOT NULL AND service_date > DATE '2024-08-19' GROUP BY code) USING (code)
FULL JOIN (SELECT hcpcs_code AS code, count(*) AS orders FROM incremental_order_load GROUP BY 1) USING (code)
WHERE len(broken_rules) > 0
