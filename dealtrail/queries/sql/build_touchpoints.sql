-- Each person's numbered timeline.
SELECT touchpoint_key, person_id, campaign_key, channel_id, account_id, touchpoint_at,
       touchpoint_type, touchpoint_source, is_conversion, session_id, page_url,
       row_number() OVER timeline AS touchpoint_sequence,
       touchpoint_at::DATE - lag(touchpoint_at::DATE) OVER timeline
           AS days_since_previous_touchpoint
FROM distinct_touches LEFT JOIN merge_persons USING (person_id)
WINDOW timeline AS (PARTITION BY person_id ORDER BY touchpoint_at, touchpoint_key)
