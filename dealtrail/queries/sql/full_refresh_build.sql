-- The rows and distinct keys of the ten stored tables.
SELECT * FROM (
    SELECT 'unf_account', 'unified', count(*), count(DISTINCT account_key)
    FROM build_accounts
    UNION ALL
    SELECT 'unf_person', 'unified', count(*), count(DISTINCT person_key)
    FROM build_persons
    UNION ALL
    SELECT 'unf_opportunity', 'unified', count(*), count(DISTINCT opportunity_key)
    FROM build_opportunities
    UNION ALL
    SELECT 'unf_campaign', 'unified', count(*), count(DISTINCT campaign_key)
    FROM build_campaigns
    UNION ALL
    SELECT 'unf_channel', 'unified', count(*), count(DISTINCT channel_key)
    FROM build_channels
    UNION ALL
    SELECT 'unf_touchpoint', 'unified', count(*), count(DISTINCT touchpoint_key)
    FROM build_touchpoints
    UNION ALL
    SELECT 'unf_stage_transition', 'unified', count(*), count(DISTINCT transition_key)
    FROM build_stage_transitions
    UNION ALL
    SELECT 'unf_daily_ad_spend', 'unified', count(*), count(DISTINCT campaign_key)
    FROM build_daily_ad_spend
    UNION ALL
    SELECT 'mrt_attribution', 'marts', count(*), count(DISTINCT touchpoint_key)
    FROM attribute_linear
    UNION ALL
    SELECT 'feat_person_scoring', 'features', count(*), count(DISTINCT person_id)
    FROM person_features
) AS stored(table_name, layer, row_count, distinct_keys)
