-- uses: distinct_orders, first_claim_per_order
WITH attributes AS (
    SELECT o.facility_id, o.provider_name, date_trunc('month', o.order_day)::DATE AS order_month, matched,
           CASE WHEN coalesce(mrn_normalized, '') = '' THEN 'missing' WHEN mrn_normalized = mrn THEN 'clean'
                ELSE 'formatted' END AS mrn_form
    FROM distinct_orders o JOIN first_claim_per_order USING (order_number)
), patterns AS (
    SELECT facility_id, provider_name, order_month, mrn_form,
           count(*) AS total_orders, count(*) FILTER (matched) AS matched_orders,
           4 - bit_count(grouping(facility_id, provider_name, order_month, mrn_form)) AS fixed
    FROM attributes
    GROUP BY CUBE (facility_id, provider_name, order_month, mrn_form)
), overall AS (
    SELECT count(*)::HUGEINT AS orders, count(*) FILTER (matched)::HUGEINT AS hits FROM attributes
)
SELECT patterns.* EXCLUDE (fixed), (20000 * matched_orders + total_orders) // (2 * total_orders) / 100 AS match_rate_pct
FROM patterns, overall
WHERE fixed BETWEEN 1 AND 3 AND total_orders >= 10
  AND fixed = list_count([facility_id::VARCHAR, provider_name, order_month::VARCHAR, mrn_form])
  AND 5 * (hits * total_orders - matched_orders * orders) > orders * total_orders
