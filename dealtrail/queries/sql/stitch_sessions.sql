-- One row per cookie, session id and session number, taken from its first event.
SELECT user_pseudo_id, ga_session_id, ga_session_number, event_at AS session_start_at,
       last_value(event_at) OVER visit AS session_end_at,
       date_diff('second', date_trunc('second', event_at),
                 date_trunc('second', last_value(event_at) OVER visit)) AS session_duration_sec,
       count(*) FILTER (event_name = 'page_view') OVER visit AS page_view_count,
       count(*) OVER visit AS event_count,
       (sum(engagement_time_msec) OVER visit)::BIGINT AS total_engagement_time_msec,
       page_location AS landing_page, last_value(page_location) OVER visit AS exit_page,
       utm_source, utm_medium, utm_campaign, utm_content, gclid, geo_country, device_category,
       device_browser, max(user_id) OVER visit AS user_id,
       bool_or(event_name IN ('form_submit', 'demo_request', 'content_download')) OVER visit
           AS has_conversion,
       source_system
FROM stage_web_events
WINDOW visit AS (
    PARTITION BY user_pseudo_id, ga_session_id, ga_session_number
    ORDER BY event_at, page_location, utm_source, utm_medium, utm_campaign, utm_content, gclid,
             geo_country, device_category, device_browser
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER visit = 1
