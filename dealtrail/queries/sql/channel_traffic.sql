-- Sessions per channel and campaign tag.
WITH visits AS (
    SELECT *, lower(ifnull(utm_source, 'none') || '__' || ifnull(utm_medium, 'none')) AS channel_id,
           EXISTS (SELECT * FROM resolve_identity AS known
                   WHERE known.user_pseudo_id = visit.user_pseudo_id AND person_id IS NOT NULL)
               AS is_known
    FROM stitch_sessions AS visit
    WHERE user_pseudo_id IS NOT NULL
)
SELECT channel_id, nullif(lower(utm_campaign), '') AS campaign_tag, channel_name,
       count(*) AS session_count, count(*) FILTER (is_known) AS known_sessions,
       count(*) FILTER (NOT is_known) AS anonymous_sessions,
       count(*) FILTER (has_conversion) AS converting_sessions,
       count(DISTINCT user_pseudo_id) AS visitor_count,
       sum(page_view_count)::BIGINT AS page_view_count,
       avg(has_conversion::INTEGER) AS conversion_rate
FROM visits JOIN channel_labels USING (channel_id)
GROUP BY ALL
