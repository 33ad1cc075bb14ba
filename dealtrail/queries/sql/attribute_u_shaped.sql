-- 40% each for the first and last touch, 20% for those between.
WITH placed AS (
    SELECT *, count(*) OVER (PARTITION BY opportunity_id) AS n,
           row_number() OVER (PARTITION BY opportunity_id ORDER BY touchpoint_at, touchpoint_key)
               AS place
    FROM attribute_linear
), weighed AS (
    SELECT *, CASE WHEN n <= 2 THEN 1 / n WHEN place IN (1, n) THEN 0.4 ELSE 0.2 / (n - 2) END AS w
    FROM placed
)
SELECT touchpoint_key, opportunity_id, person_id, campaign_key, channel_id, touchpoint_at,
       'u_shaped' AS attribution_model, w AS attribution_weight,
       deal_amount::DOUBLE * w AS attributed_revenue_amount
FROM weighed
