-- Live accounts under their staged names.
SELECT id AS account_id, account_name, account_type, industry,
       number_of_employees AS employee_count, annual_revenue AS annual_revenue_amount, website,
       billing_country, owner_id, created_date AS created_at, last_modified_date AS updated_at,
       'salesforce' AS source_system
FROM crm_account
WHERE NOT is_deleted
