-- Each touch of a known person once, with when its earliest cookie was identified.
WITH recorded AS (
    SELECT * FROM web_touches LEFT JOIN resolve_identity USING (user_pseudo_id, person_id)
    UNION ALL BY NAME
    SELECT * FROM crm_touches
)
SELECT md5(concat_ws('-', person_id, strftime(touchpoint_at, '%Y-%m-%d %H:%M:%S.%f'),
                     touchpoint_type, ifnull(page_url, '__null__'), touchpoint_source,
                     ifnull(utm_campaign, '__null__'))) AS touchpoint_key,
       *, min(first_identified_at) OVER repeats AS known_at
FROM recorded
WHERE person_id IS NOT NULL
WINDOW repeats AS (PARTITION BY person_id, touchpoint_at, touchpoint_type, ifnull(page_url, ''),
                                touchpoint_source, ifnull(utm_campaign, ''))
QUALIFY 1 = row_number() OVER (
    repeats ORDER BY campaign_key, channel_id, session_id, is_conversion, page_url, utm_campaign)
