-- uses: order_extract, described_lines
WITH checked AS (
    SELECT EXISTS (SELECT 1 FROM dim_location WHERE upper(trim(location_name)) = upper(trim(facility_name))) AS known,
           EXISTS (SELECT 1 FROM described_lines l
                   WHERE l.link_key = o.link_key AND is_current AND service_date >= order_day) AS billed
    FROM order_extract o
    WHERE order_day > DATE '2024-08-19'
), counts AS (
    SELECT count(*) AS orders, count(*) FILTER (known) AS mapped, count(*) FILTER (billed) AS claimed,
           count(*) FILTER (known AND billed) AS kept
    FROM checked
)
SELECT orders AS total_orders, mapped AS orders_with_facility_mapping, claimed AS orders_with_matching_claims,
       kept AS mapped_orders_with_claims,
       (20000 * claimed + orders) // nullif(2 * orders, 0) / 100 AS current_match_rate_pct,
       (20000 * kept + mapped) // nullif(2 * mapped, 0) / 100 AS enforced_mapping_match_rate_pct,
       (20000 * (orders - mapped) + orders) // nullif(2 * orders, 0) / 100 AS pct_orders_dropped_by_enforcement
FROM counts
