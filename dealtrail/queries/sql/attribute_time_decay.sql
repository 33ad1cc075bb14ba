-- Credit that halves for every seven days before the deal.
WITH weighed AS (
    SELECT *, pow(2, -days_to_opportunity / 7)
              / sum(pow(2, -days_to_opportunity / 7)) OVER (PARTITION BY opportunity_id) AS w
    FROM attribute_linear
)
SELECT touchpoint_key, opportunity_id, person_id, campaign_key, channel_id, touchpoint_at,
       'time_decay' AS attribution_model, w AS attribution_weight,
       deal_amount::DOUBLE * w AS attributed_revenue_amount
FROM weighed
