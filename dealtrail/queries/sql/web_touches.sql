-- Page views and conversions, once per person of their cookie.
SELECT user_pseudo_id, person_id, event_timestamp AS touchpoint_at, event_name AS touchpoint_type,
       'ga4' AS touchpoint_source, event_name <> 'page_view' AS is_conversion,
       ga_session_id::VARCHAR AS session_id, page_location AS page_url, utm_campaign, channel_id,
       (SELECT min(campaign_key) FROM build_campaigns AS campaign
        WHERE campaign.platform = 'google_ads'
          AND lower(replace(campaign_name, ' ', '-')) = lower(utm_campaign)) AS campaign_key
FROM web_event AS event
LEFT JOIN resolve_identity USING (user_pseudo_id)
JOIN build_channels AS channel
  ON channel.utm_source IS NOT DISTINCT FROM event.utm_source
 AND channel.utm_medium IS NOT DISTINCT FROM event.utm_medium
WHERE event_name IN ('page_view', 'form_submit', 'demo_request', 'content_download')
