-- One touch per campaign membership.
SELECT campaign_member_id,
       if(contact_id <> '', contact_id, ifnull(converted_contact_id, lead_id)) AS person_id,
       ifnull(first_responded_at, member.created_at) AS touchpoint_at,
       CASE lower(campaign_type) WHEN 'webinar' THEN 'event_attended'
            WHEN 'email' THEN 'email_responded' ELSE 'campaign_response' END AS touchpoint_type,
       'salesforce' AS touchpoint_source, has_responded AS is_conversion,
       NULL::VARCHAR AS session_id, NULL::VARCHAR AS page_url, campaign_id AS utm_campaign,
       'none__none' AS channel_id, campaign_key
FROM stage_campaign_members AS member
LEFT JOIN stage_leads USING (lead_id)
LEFT JOIN (SELECT * FROM build_campaigns WHERE platform = 'salesforce') USING (campaign_id)
