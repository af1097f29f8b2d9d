-- uses: incremental_order_load
WITH decisions AS (
    SELECT *, coalesce(upper(rtrim(auth_status)), '') AS decision,
           if(decision IN ('APPROVED', 'DENIED') AND auth_ts >= order_ts, auth_ts::DATE - order_ts::DATE, NULL) AS gap
    FROM incremental_order_load WHERE auth_required
)
SELECT dme_category, count(*) AS order_count,
       count(*) FILTER (decision = 'APPROVED') AS approved, count(*) FILTER (decision = 'DENIED') AS denied,
       order_count - approved - denied AS undecided,
       count(*) FILTER (order_status = 'Delivered' AND decision <> 'APPROVED') AS delivered_unapproved,
       quantile_cont(gap, 0.5) AS median_days, quantile_cont(gap, 0.9) AS p90_days
FROM decisions
GROUP BY dme_category
