-- Return per link tag of the ad campaigns.
SELECT nullif(lower(replace(campaign_name, ' ', '-')), '') AS link_tag,
       min(campaign_key) AS campaign_key,
       string_agg(DISTINCT platform, ', ' ORDER BY platform) AS platforms,
       count(*) AS campaign_count, sum(total_spend_amount)::DECIMAL(28,2) AS spend_amount,
       sum(total_clicks_count)::BIGINT AS clicks_count,
       sum(total_touchpoint_count)::BIGINT AS touchpoint_count,
       sum(total_attributed_revenue_amount) AS attributed_revenue_amount,
       (attributed_revenue_amount - spend_amount) / nullif(spend_amount, 0) AS roi
FROM all_platform_campaign_roi AS campaign
WHERE platform <> 'salesforce'
GROUP BY link_tag, if(campaign_name <> '', NULL, campaign.campaign_key)
