-- Live leads with cleaned emails.
SELECT id AS lead_id, first_name, last_name, lower(trim(email, ' ')) AS email,
       company AS company_name, title, phone, status AS lead_status, lead_source, is_converted,
       converted_contact_id, converted_account_id, converted_opportunity_id, converted_date,
       owner_id, created_date AS created_at, last_modified_date AS updated_at,
       'salesforce' AS source_system
FROM crm_lead
WHERE NOT is_deleted
