-- Every touch with its context and its account's next deal.
SELECT touch.person_id,
       coalesce(first_name || ' ' || last_name, first_name, last_name) AS person_name, email,
       account_name, person_status, touchpoint_sequence, touchpoint_at, touchpoint_type,
       campaign_name, channel_name, page_url, days_since_previous_touchpoint,
       ifnull(transitioned_at > touchpoint_at, false) AS is_pre_mql,
       opportunity_id IS NOT NULL AS is_pre_opportunity, opportunity_id, deal_amount
FROM build_touchpoints AS touch
LEFT JOIN build_accounts USING (account_id)
LEFT JOIN build_persons USING (person_id)
LEFT JOIN build_campaigns USING (campaign_key)
LEFT JOIN channel_labels USING (channel_id)
LEFT JOIN build_stage_transitions AS step ON step.person_id = touch.person_id AND to_stage = 'MQL'
LEFT JOIN build_opportunities AS deal
       ON deal.account_id = touch.account_id AND deal.created_at > touchpoint_at
QUALIFY row_number() OVER (PARTITION BY touchpoint_key ORDER BY created_at, opportunity_id) = 1
