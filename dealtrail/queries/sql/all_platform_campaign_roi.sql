-- Return per campaign of any platform. For matching touches, all ads stand in as search ads.
WITH every_campaign AS (SELECT * FROM union_campaigns),
every_spend AS (SELECT * FROM union_ad_platforms),
per_campaign AS (
    WITH build_campaigns AS (
        SELECT * REPLACE (if(platform = 'salesforce', platform, 'google_ads') AS platform)
        FROM every_campaign
    ), build_daily_ad_spend AS (
        SELECT md5(campaign_id || '-' || platform) AS campaign_key, clicks AS clicks_count,
               impressions AS impressions_count,
               round(spend_amount, 2)::DECIMAL(18,2) AS spend_amount
        FROM every_spend
    )
    SELECT * FROM ({{campaign_roi}})
)
SELECT per_campaign.* REPLACE (every_campaign.platform AS platform)
FROM per_campaign JOIN every_campaign USING (campaign_key)
