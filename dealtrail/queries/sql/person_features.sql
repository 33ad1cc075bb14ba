-- Lead-scoring features per person and date.
SELECT person_id, as_of_date, person_status, lead_source, max(age) AS days_since_first_touch,
       min(age) AS days_since_last_touch, count(*) FILTER (age <= 7) AS touchpoint_count_7d,
       count(*) FILTER (age <= 30) AS touchpoint_count_30d, count(*) AS touchpoint_count_all,
       count(DISTINCT channel_id) FILTER (age <= 30) AS distinct_channel_count_30d,
       count(*) FILTER (age <= 7 AND touchpoint_type = 'page_view') AS page_view_count_7d,
       count(*) FILTER (age <= 30 AND touchpoint_type = 'page_view') AS page_view_count_30d,
       count(*) FILTER (touchpoint_type = 'form_submit') AS form_submit_count_all,
       count(*) FILTER (touchpoint_type = 'content_download') AS content_download_count_all,
       bool_or(touchpoint_type = 'demo_request') AS has_demo_request,
       count(DISTINCT session_id) FILTER (age <= 30) AS session_count_30d,
       (max(age) - min(age)) / nullif(count(*) - 1, 0) AS avg_days_between_touchpoints
FROM visible_touches JOIN build_persons USING (person_id)
GROUP BY ALL
