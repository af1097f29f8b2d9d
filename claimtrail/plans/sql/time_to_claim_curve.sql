-- uses: first_claim_per_order
WITH endings AS (
    SELECT least(DATE '2025-08-19' - order_day, 180) AS span,
           coalesce(days_to_claim <= span, false) AS is_claim,
           if(is_claim, days_to_claim, span) AS end_day
    FROM first_claim_per_order
    WHERE order_day <= DATE '2025-08-19'
), daily AS (
    SELECT day_number::INT AS day_number,
           (SELECT count(*) FROM endings WHERE end_day >= day_number) AS at_risk,
           (SELECT count(*) FROM endings WHERE end_day = day_number AND is_claim) AS claimed
    FROM range(181) AS numbers (day_number)
)
SELECT *, 1 - product(1 - claimed / greatest(at_risk, 1)) OVER (ORDER BY day_number) AS claimed_share
FROM daily
