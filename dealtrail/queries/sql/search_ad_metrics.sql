-- Search-ad totals per campaign and day.
SELECT source_system AS platform, campaign_id, report_date, sum(clicks)::BIGINT AS clicks,
       sum(impressions)::BIGINT AS impressions, sum(spend_amount)::DECIMAL(28,6) AS spend_amount,
       sum(conversions_count)::DECIMAL(28,6) AS conversions_count,
       sum(conversions_value_amount)::DECIMAL(28,6) AS conversions_value_amount
FROM stage_search_stats
GROUP BY ALL
