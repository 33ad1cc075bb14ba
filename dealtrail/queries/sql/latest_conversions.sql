-- Per contact, the lead most recently converted to it.
SELECT DISTINCT ON (converted_contact_id)
       converted_contact_id AS contact_id, lead_id, lead_status, converted_date
FROM stage_leads
WHERE is_converted AND converted_contact_id IS NOT NULL
ORDER BY converted_contact_id, converted_date DESC NULLS FIRST, lead_id
