-- Spend, traffic, credit and return per campaign.
WITH spent AS (
    SELECT campaign_key, sum(spend_amount) AS spend, sum(impressions_count) AS impressions,
           sum(clicks_count) AS clicks
    FROM build_daily_ad_spend GROUP BY ALL
), seen AS (
    SELECT campaign_key, channel_name, sum(count(*)) OVER (PARTITION BY campaign_key) AS touches
    FROM build_touchpoints JOIN channel_labels USING (channel_id)
    GROUP BY campaign_key, channel_name
    QUALIFY row_number() OVER (PARTITION BY campaign_key ORDER BY count(*) DESC, channel_name) = 1
), earned AS (
    SELECT campaign_key, sum(attributed_revenue_amount) AS revenue
    FROM attribute_linear WHERE is_won GROUP BY ALL
), pending AS (
    SELECT campaign_key, sum(deal_amount) AS open_amount
    FROM (SELECT DISTINCT campaign_key, opportunity_id, deal_amount
          FROM attribute_linear WHERE NOT is_closed)
    GROUP BY ALL
)
SELECT campaign_key, campaign_id, campaign_name, campaign_type, channel_name, platform, start_date,
       end_date, budget_amount, ifnull(spend, 0)::DECIMAL(28,2) AS total_spend_amount,
       ifnull(impressions, 0)::BIGINT AS total_impressions_count,
       ifnull(clicks, 0)::BIGINT AS total_clicks_count,
       total_clicks_count / nullif(impressions, 0) AS click_through_rate,
       total_spend_amount::DOUBLE / nullif(clicks, 0) AS cost_per_click_amount,
       ifnull(touches, 0)::BIGINT AS total_touchpoint_count,
       ifnull(revenue, 0) AS total_attributed_revenue_amount,
       ifnull(open_amount, 0)::DOUBLE AS total_open_amount,
       (ifnull(revenue, 0) - spend) / nullif(spend, 0) AS roi,
       ifnull(revenue, 0) / nullif(spend, 0) AS roas
FROM build_campaigns
LEFT JOIN spent USING (campaign_key) LEFT JOIN seen USING (campaign_key)
LEFT JOIN earned USING (campaign_key) LEFT JOIN pending USING (campaign_key)
