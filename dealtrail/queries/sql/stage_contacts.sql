-- Live contacts with cleaned emails.
SELECT id AS contact_id, account_id, first_name, last_name, lower(trim(email, ' ')) AS email,
       title, phone, lead_source, owner_id, created_date AS created_at,
       last_modified_date AS updated_at, 'salesforce' AS source_system
FROM crm_contact
WHERE NOT is_deleted
