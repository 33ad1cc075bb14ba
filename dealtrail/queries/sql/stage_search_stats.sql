-- Every search-ad metric slice, in dollars.
SELECT customer_id::VARCHAR AS customer_id, report_date, campaign_id::VARCHAR AS campaign_id,
       clicks, impressions, (cost_micros::DECIMAL(26,0) * 0.000001)::DECIMAL(26,6) AS spend_amount,
       conversions AS conversions_count, conversions_value AS conversions_value_amount,
       'google_ads' AS source_system
FROM search_campaign_stats
