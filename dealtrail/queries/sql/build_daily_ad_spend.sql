-- The unified spend table.
SELECT md5(campaign_id || '-google_ads') AS campaign_key, platform, report_date AS spend_date,
       impressions AS impressions_count, clicks AS clicks_count,
       round(spend_amount, 2)::DECIMAL(18,2) AS spend_amount,
       conversions_count::DECIMAL(18,6) AS conversions_count,
       conversions_value_amount::DECIMAL(18,6) AS conversions_value_amount
FROM search_ad_metrics
