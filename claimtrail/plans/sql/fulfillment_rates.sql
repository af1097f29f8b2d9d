-- uses: fulfillment_summary_report
SELECT *, (20000 * filled + ordered) // nullif(2 * ordered, 0) / 100 AS conversion_pct
FROM (
    SELECT 'facility' AS grouped_by, facility_state, facility_name, NULL AS provider_name,
           sum(dme_ordered)::BIGINT AS ordered, sum(dme_filled)::BIGINT AS filled
    FROM fulfillment_summary_report GROUP BY facility_state, facility_name
    UNION ALL
    SELECT 'provider', NULL, NULL, provider_name, sum(dme_ordered)::BIGINT, sum(dme_filled)::BIGINT
    FROM fulfillment_summary_report GROUP BY provider_name)
