-- Every web event, typed and renamed.
SELECT CASE WHEN regexp_full_match(event_date, '[0-9]{8}') AND event_date >= '0001'
            THEN try_strptime(event_date, '%Y%m%d')::DATE END AS event_date,
       event_timestamp AS event_at,
       * EXCLUDE (event_date, event_timestamp, platform, synced_at)
         REPLACE (ga_session_id::VARCHAR AS ga_session_id),
       platform AS device_platform, 'ga4' AS source_system
FROM web_event
