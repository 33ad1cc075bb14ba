-- All credit for each deal's earliest touch.
SELECT DISTINCT ON (opportunity_id)
       touchpoint_key, opportunity_id, person_id, campaign_key, channel_id, touchpoint_at,
       'first_touch' AS attribution_model, 1::DOUBLE AS attribution_weight,
       deal_amount::DOUBLE AS attributed_revenue_amount
FROM attribute_linear
ORDER BY opportunity_id, touchpoint_at, touchpoint_key
