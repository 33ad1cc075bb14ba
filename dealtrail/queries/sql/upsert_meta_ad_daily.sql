-- The last delivered line per Meta ad and day.
SELECT DISTINCT ON (ad_id, report_date)
       f[1]::BIGINT::VARCHAR AS ad_id, f[7]::DATE AS report_date,
       f[2]::BIGINT::VARCHAR AS account_id, f[3] AS ad_name, f[4]::BIGINT::VARCHAR AS adset_id,
       f[5] AS adset_name, f[6]::BIGINT::VARCHAR AS campaign_id, f[8]::BIGINT AS impressions,
       f[9]::BIGINT AS clicks, f[10]::DECIMAL(18,6) AS spend_amount, f[11]::BIGINT AS reach,
       f[12]::DECIMAL(18,6) AS frequency, synced_at
FROM good_feed_lines
WHERE feed = 'meta_ad_daily'
ORDER BY ad_id, report_date, synced_at DESC, file_name DESC, line_number DESC
