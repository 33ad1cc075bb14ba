-- The rows of all six rule-based models.
SELECT touchpoint_key, opportunity_id, person_id, campaign_key, channel_id, touchpoint_at,
       attribution_model, attribution_weight, attributed_revenue_amount
FROM attribute_linear
UNION ALL SELECT * FROM attribute_first_touch
UNION ALL SELECT * FROM attribute_last_touch
UNION ALL SELECT * FROM attribute_u_shaped
UNION ALL SELECT * FROM attribute_time_decay
UNION ALL SELECT * FROM attribute_shapley
