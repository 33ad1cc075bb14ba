-- Live CRM campaigns under their staged names.
SELECT id AS campaign_id, campaign_name, campaign_type, status AS campaign_status, start_date,
       end_date, is_active, budgeted_cost AS budgeted_cost_amount,
       actual_cost AS actual_cost_amount, created_date AS created_at, 'salesforce' AS source_system
FROM crm_campaign
WHERE NOT is_deleted
