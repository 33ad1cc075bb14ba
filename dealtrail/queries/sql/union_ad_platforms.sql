-- All three platforms per campaign and day.
SELECT * FROM search_ad_metrics
UNION ALL
SELECT 'linkedin_ads', campaign_id, report_date, clicks, impressions, spend_amount,
       external_website_conversions, NULL
FROM upsert_linkedin_daily
UNION ALL
SELECT 'meta_ads', campaign_id, report_date, sum(clicks)::BIGINT, sum(impressions)::BIGINT,
       sum(spend_amount)::DECIMAL(28,6), NULL, NULL
FROM upsert_meta_ad_daily
GROUP BY campaign_id, report_date
