-- uses: unmatched_order_reasons
SELECT DATE '2025-08-19' AS metric_date, sum(order_count)::BIGINT AS total_orders,
       max(order_count) FILTER (reason = 'tracked') AS matched_orders,
       max(order_pct) FILTER (reason = 'tracked') AS match_rate,
       '{' || string_agg('"' || reason || '":' || order_count, ',' ORDER BY reason) FILTER (reason <> 'tracked') || '}'
           AS unmatched_reasons,
       max(order_count) FILTER (reason = 'facility_mapping') AS facility_mapping_issues,
       max(order_count) FILTER (reason = 'patient_matching') AS patient_mapping_issues
FROM unmatched_order_reasons
