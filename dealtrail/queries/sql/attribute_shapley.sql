-- Equal credit per channel, shared equally by the channel's touches.
WITH weighed AS (
    SELECT *, 1 / (count(DISTINCT channel_id) OVER (PARTITION BY opportunity_id)
                   * count(*) OVER (PARTITION BY opportunity_id, channel_id)) AS w
    FROM attribute_linear
)
SELECT touchpoint_key, opportunity_id, person_id, campaign_key, channel_id, touchpoint_at,
       'shapley' AS attribution_model, w AS attribution_weight,
       deal_amount::DOUBLE * w AS attributed_revenue_amount
FROM weighed
