-- The fields of each valid feed line as list f, with null for an empty one.
SELECT feed, synced_at, file_name, line_number,
       [nullif(value, '') FOR value IN string_split(line_text, ',')] AS f
FROM social_ad_feed JOIN validate_social_feeds USING (file_name, line_number, feed)
WHERE verdict = 'ok'
