-- Linear credit per campaign and deal.
WITH shares AS (
    SELECT campaign_key, opportunity_id, count(*) AS touchpoint_count,
           min(touchpoint_at) AS first_touchpoint_at, max(touchpoint_at) AS last_touchpoint_at,
           sum(attribution_weight) AS attribution_weight,
           sum(attributed_revenue_amount) AS attributed_revenue_amount
    FROM attribute_linear GROUP BY ALL
)
SELECT campaign_key, campaign_name, opportunity_id, opportunity_name, account_name,
       opportunity_stage, deal_amount, is_closed, is_won,
       shares.* EXCLUDE (campaign_key, opportunity_id),
       if(is_closed = false, deal_amount, 0)::DECIMAL(18,2) AS influenced_open_amount
FROM shares
JOIN build_campaigns USING (campaign_key) JOIN build_opportunities USING (opportunity_id)
LEFT JOIN build_accounts USING (account_id)
