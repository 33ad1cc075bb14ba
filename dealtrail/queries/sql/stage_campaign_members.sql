-- Live campaign memberships under their staged names.
SELECT id AS campaign_member_id, campaign_id, lead_id, contact_id, status AS member_status,
       has_responded, first_responded_date AS first_responded_at, created_date AS created_at,
       'salesforce' AS source_system
FROM crm_campaign_member
WHERE NOT is_deleted
