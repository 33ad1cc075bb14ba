-- Each staging view reconciled with its raw table.
SELECT view_name, source_system, raw_rows, staged_rows, email_count,
       spend_amount::DECIMAL(28,6) AS spend_amount
FROM (
    SELECT 'stg_crm_account', 'salesforce', (SELECT count(*) FROM crm_account), count(*), NULL, NULL
    FROM stage_accounts
    UNION ALL
    SELECT 'stg_crm_contact', 'salesforce', (SELECT count(*) FROM crm_contact), count(*),
           count(DISTINCT email), NULL
    FROM stage_contacts
    UNION ALL
    SELECT 'stg_crm_lead', 'salesforce', (SELECT count(*) FROM crm_lead), count(*),
           count(DISTINCT email), NULL
    FROM stage_leads
    UNION ALL
    SELECT 'stg_crm_opportunity', 'salesforce', (SELECT count(*) FROM crm_opportunity), count(*),
           NULL, NULL
    FROM stage_opportunities
    UNION ALL
    SELECT 'stg_crm_campaign', 'salesforce', (SELECT count(*) FROM crm_campaign), count(*),
           NULL, NULL
    FROM stage_campaigns
    UNION ALL
    SELECT 'stg_crm_campaign_member', 'salesforce', (SELECT count(*) FROM crm_campaign_member),
           count(*), NULL, NULL
    FROM stage_campaign_members
    UNION ALL
    SELECT 'stg_search_campaign_history', 'google_ads',
           (SELECT count(*) FROM search_campaign_history), count(*), NULL, NULL
    FROM stage_search_campaigns
    UNION ALL
    SELECT 'stg_search_campaign_stats', 'google_ads', (SELECT count(*) FROM search_campaign_stats),
           count(*), NULL, sum(spend_amount)
    FROM stage_search_stats
    UNION ALL
    SELECT 'stg_web_event', 'ga4', (SELECT count(*) FROM web_event), count(*), NULL, NULL
    FROM stage_web_events
) AS views(view_name, source_system, raw_rows, staged_rows, email_count, spend_amount)
