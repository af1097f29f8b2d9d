-- uses: checked_current_orders, patient_identity_resolution, facility_crosswalk_refresh
WITH judged AS (
    SELECT order_id,
           CASE WHEN code_included IS NOT TRUE OR coalesce(outcome, 'exception') = 'exception'
                  OR coalesce(action, 'exception') IN ('exception', 'dormant') THEN 'system_exception'
                WHEN outcome = 'review' OR action IN ('review', 'conflict') THEN 'pending_review'
                ELSE 'tracked' END AS visibility
    FROM (SELECT DISTINCT order_id FROM order_feed WHERE order_id IS NOT NULL)
    LEFT JOIN checked_current_orders USING (order_id)
    LEFT JOIN patient_identity_resolution USING (patient_id)
    LEFT JOIN facility_crosswalk_refresh USING (facility_id)
), counts AS (
    SELECT visibility, target::DOUBLE AS target_pct, count(order_id) AS order_count, (SELECT count(*) FROM judged) AS n
    FROM (VALUES ('tracked', 92), ('pending_review', 5), ('system_exception', 3)) AS targets (visibility, target)
    LEFT JOIN judged USING (visibility)
    GROUP BY visibility, target
)
SELECT visibility, order_count, (20000 * order_count + n) // nullif(2 * n, 0) / 100 AS order_pct, target_pct,
       if(visibility = 'tracked', order_pct >= target_pct, order_pct <= target_pct) IS TRUE AS meets_target
FROM counts
