-- Equal credit for every touch in the 180 days before a deal.
SELECT touchpoint_key, opportunity_id, person_id, campaign_key, channel_id, channel_name,
       touchpoint_at, touchpoint_type, 'linear' AS attribution_model,
       1 / count(*) OVER deal AS attribution_weight,
       deal_amount::DOUBLE / count(*) OVER deal AS attributed_revenue_amount, deal_amount,
       opportunity_stage, is_won, is_closed,
       created_at::DATE - touchpoint_at::DATE AS days_to_opportunity
FROM build_touchpoints
JOIN build_opportunities USING (account_id)
JOIN channel_labels USING (channel_id)
WHERE touchpoint_at >= created_at - INTERVAL 180 DAY AND touchpoint_at < created_at
WINDOW deal AS (PARTITION BY opportunity_id)
