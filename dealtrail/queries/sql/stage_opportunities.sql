-- Live deals under their staged names.
SELECT id AS opportunity_id, account_id, opportunity_name, stage_name AS opportunity_stage,
       amount AS deal_amount, close_date, probability, is_closed, is_won, lead_source, owner_id,
       created_date AS created_at, last_modified_date AS updated_at, 'salesforce' AS source_system
FROM crm_opportunity
WHERE NOT is_deleted
