-- uses: latency_distribution, facility_match_rates, match_window_breakdown, monthly_match_trend
-- uses: daily_quality_report, facility_mapping_coverage, mapping_enforcement_impact
WITH standing (check_name, metric_value, fails_if, threshold) AS (
    SELECT 'match_rate_critical', match_rate_pct, 'below', 70 FROM latency_distribution
    UNION ALL SELECT 'match_rate_low', match_rate_pct, 'below', 80 FROM latency_distribution
    UNION ALL SELECT 'latency_high', p90_days, 'above', 60 FROM latency_distribution
    UNION ALL SELECT 'facility_spread', round(max(match_rate_pct) - min(match_rate_pct), 2), 'above', 20
              FROM facility_match_rates
    UNION ALL SELECT 'claims_before_order', claims_before_order, 'above', 0 FROM match_window_breakdown
    UNION ALL SELECT 'code_coverage', metric_value, 'below', 95
              FROM daily_quality_report WHERE metric_name = 'HCPCS_Coverage_Rate'
    UNION ALL SELECT 'mapped_orders', round(100 - order_pct, 2), 'below', 95
              FROM facility_mapping_coverage WHERE best_confidence = 'Unmapped'
    UNION ALL SELECT 'high_confidence', facility_pct, 'below', 90
              FROM facility_mapping_coverage WHERE best_confidence = 'High'
    UNION ALL SELECT 'mapping_loss', pct_orders_dropped_by_enforcement, 'at least', 2 FROM mapping_enforcement_impact
), checks AS (
    SELECT *, DATE '2025-08-19' AS metric_date FROM standing
    UNION ALL SELECT 'monthly_shift', abs(rate_change), 'above', 10, order_month FROM monthly_match_trend
)
SELECT check_name, metric_date, metric_value, threshold::DOUBLE AS threshold,
       (CASE fails_if WHEN 'below' THEN metric_value < threshold WHEN 'above' THEN metric_value > threshold
             ELSE metric_value >= threshold END) IS TRUE AS breached
FROM checks
