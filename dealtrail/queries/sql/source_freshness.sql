-- The age of each source's newest record at 2025-01-01 06:00.
WITH newest(table_name, newest_at, warn_hours, error_hours) AS (
    SELECT 'crm_account', max(system_modstamp), 12, 24 FROM crm_account
    UNION ALL SELECT 'crm_contact', max(system_modstamp), 12, 24 FROM crm_contact
    UNION ALL SELECT 'crm_lead', max(system_modstamp), 12, 24 FROM crm_lead
    UNION ALL SELECT 'crm_opportunity', max(system_modstamp), 12, 24 FROM crm_opportunity
    UNION ALL SELECT 'crm_campaign', max(system_modstamp), 12, 24 FROM crm_campaign
    UNION ALL SELECT 'crm_campaign_member', max(system_modstamp), 12, 24 FROM crm_campaign_member
    UNION ALL SELECT 'search_campaign_history', max(updated_at), 36, 48 FROM search_campaign_history
    UNION ALL SELECT 'search_campaign_stats', max(report_date), 36, 48 FROM search_campaign_stats
    UNION ALL SELECT 'web_event', max(event_timestamp), 48, 72 FROM web_event
)
SELECT table_name, newest_at,
       date_diff('microsecond', newest_at, TIMESTAMP '2025-01-01 06:00:00') / 3.6e9 AS age_hours,
       CASE WHEN newest_at IS NULL OR age_hours > error_hours THEN 'error'
            WHEN age_hours > warn_hours THEN 'warn' ELSE 'pass' END AS status,
       ifnull(date_trunc('hour', newest_at) < TIMESTAMP '2024-12-31 06:00:00', true) AS is_stale
FROM newest
