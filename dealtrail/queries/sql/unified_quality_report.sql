-- The checks on the unified tables.
WITH outcomes(table_name, check_type, column_name, severity, failures) AS (
    SELECT 'unf_account', 'unique', 'account_key', 'error',
           count(account_key) FROM (SELECT account_key FROM build_accounts GROUP BY ALL HAVING
           count(*) > 1)
    UNION ALL
    SELECT 'unf_account', 'not_null', 'account_key', 'error',
           count(*) - count(account_key) FROM build_accounts
    UNION ALL
    SELECT 'unf_account', 'unique', 'account_id', 'error',
           count(account_id) FROM (SELECT account_id FROM build_accounts GROUP BY ALL HAVING
           count(*) > 1)
    UNION ALL
    SELECT 'unf_account', 'not_null', 'account_id', 'error',
           count(*) - count(account_id) FROM build_accounts
    UNION ALL
    SELECT 'unf_person', 'unique', 'person_key', 'error',
           count(person_key) FROM (SELECT person_key FROM build_persons GROUP BY ALL HAVING count(*)
           > 1)
    UNION ALL
    SELECT 'unf_person', 'not_null', 'person_key', 'error',
           count(*) - count(person_key) FROM build_persons
    UNION ALL
    SELECT 'unf_opportunity', 'unique', 'opportunity_key', 'error',
           count(opportunity_key) FROM (SELECT opportunity_key FROM build_opportunities GROUP BY ALL
           HAVING count(*) > 1)
    UNION ALL
    SELECT 'unf_opportunity', 'not_null', 'opportunity_key', 'error',
           count(*) - count(opportunity_key) FROM build_opportunities
    UNION ALL
    SELECT 'unf_opportunity', 'unique', 'opportunity_id', 'error',
           count(opportunity_id) FROM (SELECT opportunity_id FROM build_opportunities GROUP BY ALL
           HAVING count(*) > 1)
    UNION ALL
    SELECT 'unf_opportunity', 'not_null', 'opportunity_id', 'error',
           count(*) - count(opportunity_id) FROM build_opportunities
    UNION ALL
    SELECT 'unf_campaign', 'unique', 'campaign_key', 'error',
           count(campaign_key) FROM (SELECT campaign_key FROM build_campaigns GROUP BY ALL HAVING
           count(*) > 1)
    UNION ALL
    SELECT 'unf_campaign', 'not_null', 'campaign_key', 'error',
           count(*) - count(campaign_key) FROM build_campaigns
    UNION ALL
    SELECT 'unf_channel', 'unique', 'channel_key', 'error',
           count(channel_key) FROM (SELECT channel_key FROM build_channels GROUP BY ALL HAVING
           count(*) > 1)
    UNION ALL
    SELECT 'unf_channel', 'not_null', 'channel_key', 'error',
           count(*) - count(channel_key) FROM build_channels
    UNION ALL
    SELECT 'unf_channel', 'unique', 'channel_id', 'error',
           count(channel_id) FROM (SELECT channel_id FROM build_channels GROUP BY ALL HAVING
           count(*) > 1)
    UNION ALL
    SELECT 'unf_channel', 'not_null', 'channel_id', 'error',
           count(*) - count(channel_id) FROM build_channels
    UNION ALL
    SELECT 'unf_touchpoint', 'unique', 'touchpoint_key', 'error',
           count(touchpoint_key) FROM (SELECT touchpoint_key FROM build_touchpoints GROUP BY ALL
           HAVING count(*) > 1)
    UNION ALL
    SELECT 'unf_touchpoint', 'not_null', 'touchpoint_key', 'error',
           count(*) - count(touchpoint_key) FROM build_touchpoints
    UNION ALL
    SELECT 'unf_stage_transition', 'unique', 'transition_key', 'error',
           count(transition_key) FROM (SELECT transition_key FROM build_stage_transitions GROUP BY
           ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'unf_stage_transition', 'not_null', 'transition_key', 'error',
           count(*) - count(transition_key) FROM build_stage_transitions
    UNION ALL
    SELECT 'unf_person', 'not_null', 'person_id', 'error',
           count(*) - count(person_id) FROM build_persons
    UNION ALL
    SELECT 'unf_opportunity', 'not_null', 'account_id', 'error',
           count(*) - count(account_id) FROM build_opportunities
    UNION ALL
    SELECT 'unf_campaign', 'not_null', 'campaign_id', 'error',
           count(*) - count(campaign_id) FROM build_campaigns
    UNION ALL
    SELECT 'unf_campaign', 'not_null', 'platform', 'error',
           count(*) - count(platform) FROM build_campaigns
    UNION ALL
    SELECT 'unf_channel', 'not_null', 'channel_name', 'error',
           count(*) - count(channel_name) FROM build_channels
    UNION ALL
    SELECT 'unf_touchpoint', 'not_null', 'person_id', 'error',
           count(*) - count(person_id) FROM build_touchpoints
    UNION ALL
    SELECT 'unf_touchpoint', 'not_null', 'touchpoint_at', 'error',
           count(*) - count(touchpoint_at) FROM build_touchpoints
    UNION ALL
    SELECT 'unf_stage_transition', 'not_null', 'person_id', 'error',
           count(*) - count(person_id) FROM build_stage_transitions
    UNION ALL
    SELECT 'unf_daily_ad_spend', 'not_null', 'campaign_key', 'error',
           count(*) - count(campaign_key) FROM build_daily_ad_spend
    UNION ALL
    SELECT 'unf_daily_ad_spend', 'not_null', 'spend_date', 'error',
           count(*) - count(spend_date) FROM build_daily_ad_spend
    UNION ALL
    SELECT 'unf_person', 'unique_combination', 'person_id+valid_from', 'error',
           count(*) FROM (SELECT person_id, valid_from FROM build_persons GROUP BY ALL HAVING
           count(*) > 1)
    UNION ALL
    SELECT 'unf_stage_transition', 'unique_combination',
           'person_id+from_stage+to_stage+transitioned_at', 'error',
           count(*) FROM (SELECT person_id, from_stage, to_stage, transitioned_at FROM
           build_stage_transitions GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'unf_daily_ad_spend', 'unique_combination', 'campaign_key+spend_date', 'error',
           count(*) FROM (SELECT campaign_key, spend_date FROM build_daily_ad_spend GROUP BY ALL
           HAVING count(*) > 1)
    UNION ALL
    SELECT 'unf_campaign', 'accepted_values', 'platform', 'error',
           count(DISTINCT platform) FROM build_campaigns WHERE platform NOT IN ('salesforce',
           'google_ads')
    UNION ALL
    SELECT 'unf_touchpoint', 'accepted_values', 'touchpoint_type', 'warn',
           count(DISTINCT touchpoint_type) FROM build_touchpoints WHERE touchpoint_type NOT IN
           ('page_view', 'form_submit', 'demo_request', 'content_download', 'event_attended',
           'email_responded', 'campaign_response')
    UNION ALL
    SELECT 'unf_person', 'relationships', 'account_id', 'error',
           count(account_id) FROM build_persons WHERE account_id NOT IN (SELECT account_id FROM
           build_accounts)
    UNION ALL
    SELECT 'unf_opportunity', 'relationships', 'account_id', 'error',
           count(account_id) FROM build_opportunities WHERE account_id NOT IN (SELECT account_id
           FROM build_accounts)
    UNION ALL
    SELECT 'unf_daily_ad_spend', 'relationships', 'campaign_key', 'warn',
           count(campaign_key) FROM build_daily_ad_spend WHERE campaign_key NOT IN (SELECT
           campaign_key FROM build_campaigns)
)
SELECT table_name, check_type, column_name, failures, if(failures = 0, 'pass', severity) AS status
FROM outcomes
