-- The verdict on each feed line. A field is written name:type, with * for a key.
WITH layouts(feed, fields) AS (
    VALUES ('linkedin_history', ['id:int*', 'last_modified_time:time*', 'account_id:int',
                'name:text', 'status:text', 'objective_type:text', 'daily_budget_amount:dec',
                'daily_budget_currency_code:text', 'cost_type:text']),
           ('linkedin_daily', ['campaign_id:int*', 'day:date*', 'clicks:int', 'impressions:int',
                'cost_in_local_currency:dec', 'cost_in_usd:dec', 'external_website_conversions:int',
                'one_click_leads:int']),
           ('meta_history', ['id:int*', 'account_id:int', 'name:text', 'status:text',
                'daily_budget:dec', 'lifetime_budget:dec', 'start_time:time', 'stop_time:time',
                'updated_time:time*', 'created_time:time']),
           ('meta_ad_daily', ['ad_id:int*', 'account_id:int', 'ad_name:text', 'adset_id:int',
                'adset_name:text', 'campaign_id:int', 'date:date*', 'impressions:int',
                'inline_link_clicks:int', 'spend:dec', 'reach:int', 'frequency:dec'])
), delivered AS (
    SELECT DISTINCT * FROM social_ad_feed LEFT JOIN layouts USING (feed)
), cells AS (
    SELECT file_name, line_number, unnest(fields) AS field, generate_subscripts(fields, 1) AS place,
           unnest(string_split(line_text, ',')) AS value
    FROM delivered
    WHERE len(string_split(line_text, ',')) = len(fields)
), faults AS (
    SELECT file_name, line_number,
           arg_min(split_part(field, ':', 1), place) FILTER (value <> '' AND NOT
               CASE rtrim(split_part(field, ':', 2), '*')
               WHEN 'int' THEN regexp_full_match(value, '-?[0-9]{1,18}')
               WHEN 'dec' THEN regexp_full_match(value, '-?[0-9]{1,12}([.][0-9]{1,6})?')
               WHEN 'date' THEN length(value) = 10 AND value >= '0001'
                   AND value IS NOT DISTINCT FROM
                       strftime(try_strptime(value, '%Y-%m-%d'), '%Y-%m-%d')
               WHEN 'time' THEN length(value) = 19 AND value >= '0001'
                   AND value IS NOT DISTINCT FROM
                       strftime(try_strptime(value, '%Y-%m-%dT%H:%M:%S'), '%Y-%m-%dT%H:%M:%S')
               ELSE true END) AS malformed,
           arg_min(split_part(field, ':', 1), place)
               FILTER (value = '' AND field LIKE '%*') AS missing
    FROM cells GROUP BY ALL
)
SELECT file_name, line_number, feed,
       CASE WHEN fields IS NULL THEN 'unknown_feed' WHEN ifnull(line_text, '') = '' THEN 'empty'
            WHEN faults.file_name IS NULL THEN 'field_count'
            WHEN malformed IS NOT NULL THEN 'bad_value' WHEN missing IS NOT NULL THEN 'missing_key'
            ELSE 'ok' END AS verdict,
       ifnull(malformed, missing) AS bad_field
FROM delivered LEFT JOIN faults USING (file_name, line_number)
