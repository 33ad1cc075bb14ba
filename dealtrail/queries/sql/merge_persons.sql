-- Every contact and every unconverted lead.
SELECT contact_id AS person_id, account_id, first_name, last_name, email, title, lead_source,
       lead_status AS person_status, lead_id IS NOT NULL AS is_converted, converted_date,
       lead_id AS original_lead_id, created_at, updated_at, source_system
FROM stage_contacts LEFT JOIN latest_conversions USING (contact_id)
UNION ALL
SELECT lead_id, NULL, first_name, last_name, email, title, lead_source, lead_status, false, NULL,
       lead_id, created_at, updated_at, source_system
FROM stage_leads
WHERE NOT is_converted
