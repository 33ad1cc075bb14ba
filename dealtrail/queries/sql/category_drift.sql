-- The shares of three columns' values before and since 2024-10-01.
WITH seen(column_name, category, seen_at) AS (
    SELECT 'lead_status', lead_status, created_at FROM stage_leads
    UNION ALL
    SELECT unnest(['utm_medium', 'channel_name']), unnest([tags.utm_medium, channel_name]),
           event_timestamp
    FROM web_event AS event
    JOIN build_channels AS tags
      ON tags.utm_source IS NOT DISTINCT FROM event.utm_source
     AND tags.utm_medium IS NOT DISTINCT FROM event.utm_medium
), counted AS (
    SELECT column_name, category, count(*) FILTER (seen_at < DATE '2024-10-01') AS baseline_count,
           count(*) FILTER (seen_at >= DATE '2024-10-01') AS current_count
    FROM seen GROUP BY ALL
)
SELECT *, baseline_count / nullif(sum(baseline_count) OVER watched, 0) AS baseline_share,
       current_count / nullif(sum(current_count) OVER watched, 0) AS current_share,
       CASE 0 WHEN baseline_count THEN 'new' WHEN current_count THEN 'gone' ELSE 'kept' END AS drift
FROM counted
WINDOW watched AS (PARTITION BY column_name)
