-- The checks on the sources.
WITH live_account AS (SELECT * FROM crm_account WHERE NOT is_deleted),
live_contact AS (SELECT * FROM crm_contact WHERE NOT is_deleted),
live_lead AS (SELECT * FROM crm_lead WHERE NOT is_deleted),
live_opportunity AS (SELECT * FROM crm_opportunity WHERE NOT is_deleted),
live_campaign AS (SELECT * FROM crm_campaign WHERE NOT is_deleted),
live_campaign_member AS (SELECT * FROM crm_campaign_member WHERE NOT is_deleted),
outcomes(table_name, check_type, column_name, severity, failures) AS (
    SELECT 'crm_account', 'unique', 'id', 'error',
           count(id) FROM (SELECT id FROM live_account GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'crm_account', 'not_null', 'id', 'error',
           count(*) - count(id) FROM live_account
    UNION ALL
    SELECT 'crm_contact', 'unique', 'id', 'error',
           count(id) FROM (SELECT id FROM live_contact GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'crm_contact', 'not_null', 'id', 'error',
           count(*) - count(id) FROM live_contact
    UNION ALL
    SELECT 'crm_lead', 'unique', 'id', 'error',
           count(id) FROM (SELECT id FROM live_lead GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'crm_lead', 'not_null', 'id', 'error',
           count(*) - count(id) FROM live_lead
    UNION ALL
    SELECT 'crm_opportunity', 'unique', 'id', 'error',
           count(id) FROM (SELECT id FROM live_opportunity GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'crm_opportunity', 'not_null', 'id', 'error',
           count(*) - count(id) FROM live_opportunity
    UNION ALL
    SELECT 'crm_campaign', 'unique', 'id', 'error',
           count(id) FROM (SELECT id FROM live_campaign GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'crm_campaign', 'not_null', 'id', 'error',
           count(*) - count(id) FROM live_campaign
    UNION ALL
    SELECT 'crm_campaign_member', 'unique', 'id', 'error',
           count(id) FROM (SELECT id FROM live_campaign_member GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'crm_campaign_member', 'not_null', 'id', 'error',
           count(*) - count(id) FROM live_campaign_member
    UNION ALL
    SELECT 'crm_contact', 'not_null', 'account_id', 'warn',
           count(*) - count(account_id) FROM live_contact
    UNION ALL
    SELECT 'crm_opportunity', 'not_null', 'account_id', 'error',
           count(*) - count(account_id) FROM live_opportunity
    UNION ALL
    SELECT 'crm_campaign_member', 'not_null', 'campaign_id', 'error',
           count(*) - count(campaign_id) FROM live_campaign_member
    UNION ALL
    SELECT 'search_campaign_history', 'not_null', 'id', 'error',
           count(*) - count(id) FROM search_campaign_history
    UNION ALL
    SELECT 'search_campaign_stats', 'not_null', 'campaign_id', 'error',
           count(*) - count(campaign_id) FROM search_campaign_stats
    UNION ALL
    SELECT 'search_campaign_stats', 'not_null', 'report_date', 'error',
           count(*) - count(report_date) FROM search_campaign_stats
    UNION ALL
    SELECT 'web_event', 'not_null', 'event_timestamp', 'error',
           count(*) - count(event_timestamp) FROM web_event
    UNION ALL
    SELECT 'web_event', 'not_null', 'user_pseudo_id', 'error',
           count(*) - count(user_pseudo_id) FROM web_event
    UNION ALL
    SELECT 'web_event', 'not_null', 'event_name', 'error',
           count(*) - count(event_name) FROM web_event
    UNION ALL
    SELECT 'crm_lead', 'accepted_values', 'status', 'error',
           count(DISTINCT status) FROM live_lead WHERE status NOT IN ('New', 'Working', 'Nurturing',
           'MQL', 'Qualified', 'Unqualified', 'Converted')
    UNION ALL
    SELECT 'crm_campaign_member', 'relationships', 'lead_id', 'error',
           count(lead_id) FROM live_campaign_member WHERE lead_id NOT IN (SELECT id FROM live_lead)
    UNION ALL
    SELECT 'crm_campaign_member', 'relationships', 'contact_id', 'error',
           count(contact_id) FROM live_campaign_member WHERE contact_id NOT IN (SELECT id FROM
           live_contact)
)
SELECT table_name, check_type, column_name, failures, if(failures = 0, 'pass', severity) AS status
FROM outcomes
