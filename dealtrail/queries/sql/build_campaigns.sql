-- CRM campaigns and the latest version of each search-ad campaign.
SELECT md5(campaign_id || '-salesforce') AS campaign_key, campaign_id, campaign_name,
       campaign_type, source_system AS platform, NULL::VARCHAR AS objective, campaign_status,
       start_date, end_date, budgeted_cost_amount AS budget_amount
FROM stage_campaigns
UNION
SELECT md5(campaign_id || '-google_ads'), campaign_id, campaign_name, 'Paid Search',
       source_system, NULL, campaign_status, start_date, end_date, NULL
FROM stage_search_campaigns
QUALIFY updated_at = max(updated_at) OVER (PARTITION BY campaign_id)
