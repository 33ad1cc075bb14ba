-- The campaign table with the latest version of each social-ad campaign.
WITH versions AS (
    SELECT f[1]::BIGINT::VARCHAR AS id, 'linkedin_ads' AS platform, f[2] AS edited, f[4] AS name,
           f[5] AS status, f[6] AS objective, NULL AS starts, NULL AS stops, f[7] AS budget,
           synced_at, file_name, line_number
    FROM good_feed_lines WHERE feed = 'linkedin_history'
    UNION ALL
    SELECT f[1]::BIGINT::VARCHAR, 'meta_ads', f[9], f[3], f[4], NULL, f[7], f[8],
           ifnull(f[6], f[5]), synced_at, file_name, line_number
    FROM good_feed_lines WHERE feed = 'meta_history'
)
SELECT * FROM build_campaigns
UNION ALL
SELECT md5(id || '-' || platform), id, name, 'Paid Social', platform, objective, status,
       starts::TIMESTAMP::DATE, stops::TIMESTAMP::DATE,
       round(budget::DECIMAL(24,6), 2)::DECIMAL(18,2)
FROM versions
QUALIFY 1 = row_number() OVER (
    PARTITION BY platform, id
    ORDER BY edited DESC, synced_at DESC, file_name DESC, line_number DESC)
