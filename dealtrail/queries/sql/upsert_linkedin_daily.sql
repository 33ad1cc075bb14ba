-- The last delivered line per LinkedIn campaign and day.
SELECT DISTINCT ON (campaign_id, report_date)
       f[1]::BIGINT::VARCHAR AS campaign_id, f[2]::DATE AS report_date, f[3]::BIGINT AS clicks,
       f[4]::BIGINT AS impressions, f[5]::DECIMAL(18,6) AS cost_in_local_currency,
       f[6]::DECIMAL(18,6) AS spend_amount, f[7]::BIGINT AS external_website_conversions,
       f[8]::BIGINT AS one_click_leads, synced_at
FROM good_feed_lines
WHERE feed = 'linkedin_daily'
ORDER BY campaign_id, report_date, synced_at DESC, file_name DESC, line_number DESC
