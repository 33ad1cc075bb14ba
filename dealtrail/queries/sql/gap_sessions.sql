-- A cookie's events, cut wherever more than 30 minutes pass.
WITH moments AS (
    SELECT user_pseudo_id, event_timestamp, count(*) AS events,
           count(*) FILTER (event_name = 'page_view') AS views,
           bool_or(event_name IN ('form_submit', 'demo_request', 'content_download')) AS converts,
           epoch_us(event_timestamp) - lag(epoch_us(event_timestamp))
               OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS pause
    FROM web_event
    WHERE user_pseudo_id IS NOT NULL
    GROUP BY user_pseudo_id, event_timestamp
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000)
                  OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS visit
    FROM moments
)
SELECT user_pseudo_id, min(event_timestamp) AS session_start_at,
       max(event_timestamp) AS session_end_at, sum(events)::BIGINT AS event_count,
       sum(views)::BIGINT AS page_view_count, bool_or(converts) AS has_conversion
FROM numbered
GROUP BY user_pseudo_id, visit
