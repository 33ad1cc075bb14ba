-- Every search-ad campaign version, with ids as text.
SELECT id::VARCHAR AS campaign_id, updated_at, customer_id::VARCHAR AS customer_id, campaign_name,
       status AS campaign_status, advertising_channel_type AS channel_type, start_date, end_date,
       'google_ads' AS source_system
FROM search_campaign_history
