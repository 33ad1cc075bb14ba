-- The ids that lead to no live parent.
SELECT table_name, column_name, missing_value, count(*) AS row_count,
       if(table_name = 'search_campaign_stats', 'warn', 'error') AS severity
FROM (
    SELECT 'crm_campaign_member', 'lead_id', lead_id
    FROM stage_campaign_members ANTI JOIN stage_leads USING (lead_id)
    UNION ALL
    SELECT 'crm_campaign_member', 'contact_id', contact_id
    FROM stage_campaign_members ANTI JOIN stage_contacts USING (contact_id)
    UNION ALL
    SELECT 'crm_contact', 'account_id', account_id
    FROM stage_contacts ANTI JOIN stage_accounts USING (account_id)
    UNION ALL
    SELECT 'crm_opportunity', 'account_id', account_id
    FROM stage_opportunities ANTI JOIN stage_accounts USING (account_id)
    UNION ALL
    SELECT 'search_campaign_stats', 'campaign_id', campaign_id
    FROM stage_search_stats ANTI JOIN stage_search_campaigns USING (campaign_id)
) AS orphans(table_name, column_name, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
