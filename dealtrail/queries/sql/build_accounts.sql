-- The unified account table.
SELECT md5(account_id) AS account_key, account_id, account_name, industry, employee_count,
       annual_revenue_amount, account_type, source_system
FROM stage_accounts
