-- The true numbers of visitors that the reach query estimates.
WITH visits AS (
    SELECT channel_name AS channel, strftime(event_timestamp, '%Y-%m') AS month, user_pseudo_id
    FROM web_event AS event
    JOIN build_channels AS tags
      ON tags.utm_source IS NOT DISTINCT FROM event.utm_source
     AND tags.utm_medium IS NOT DISTINCT FROM event.utm_medium
    WHERE user_pseudo_id IS NOT NULL
)
SELECT ifnull(channel, 'all') AS channel_name, ifnull(month, 'all') AS period,
       count(*) AS event_count, count(DISTINCT user_pseudo_id) AS visitor_count
FROM visits
GROUP BY CUBE (channel, month)
HAVING count(*) > 0
