-- The checks on the intermediate models, the credit mart and the features.
WITH outcomes(table_name, check_type, column_name, severity, failures) AS (
    SELECT 'int_ad_platforms_unioned', 'unique_combination',
           'campaign_id+platform+report_date', 'error',
           count(*) FROM (SELECT campaign_id, platform, report_date FROM search_ad_metrics GROUP BY
           ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'int_ad_platforms_unioned', 'not_null', 'campaign_id', 'error',
           count(*) - count(campaign_id) FROM search_ad_metrics
    UNION ALL
    SELECT 'int_ad_platforms_unioned', 'not_null', 'platform', 'error',
           count(*) - count(platform) FROM search_ad_metrics
    UNION ALL
    SELECT 'int_ad_platforms_unioned', 'not_null', 'report_date', 'error',
           count(*) - count(report_date) FROM search_ad_metrics
    UNION ALL
    SELECT 'int_ad_platforms_unioned', 'accepted_values', 'platform', 'error',
           count(DISTINCT platform) FROM search_ad_metrics WHERE platform NOT IN ('google_ads')
    UNION ALL
    SELECT 'int_session_stitched', 'unique_combination', 'user_pseudo_id+ga_session_id', 'error',
           count(*) FROM (SELECT user_pseudo_id, ga_session_id FROM stitch_sessions GROUP BY ALL
           HAVING count(*) > 1)
    UNION ALL
    SELECT 'int_session_stitched', 'not_null', 'user_pseudo_id', 'error',
           count(*) - count(user_pseudo_id) FROM stitch_sessions
    UNION ALL
    SELECT 'int_session_stitched', 'not_null', 'ga_session_id', 'error',
           count(*) - count(ga_session_id) FROM stitch_sessions
    UNION ALL
    SELECT 'int_session_stitched', 'not_null', 'session_start_at', 'error',
           count(*) - count(session_start_at) FROM stitch_sessions
    UNION ALL
    SELECT 'int_identity_map', 'unique', 'user_pseudo_id', 'error',
           count(user_pseudo_id) FROM (SELECT user_pseudo_id FROM resolve_identity GROUP BY ALL
           HAVING count(*) > 1)
    UNION ALL
    SELECT 'int_identity_map', 'not_null', 'user_pseudo_id', 'error',
           count(*) - count(user_pseudo_id) FROM resolve_identity
    UNION ALL
    SELECT 'int_person_merged', 'unique', 'person_id', 'error',
           count(person_id) FROM (SELECT person_id FROM merge_persons GROUP BY ALL HAVING count(*) >
           1)
    UNION ALL
    SELECT 'int_person_merged', 'not_null', 'person_id', 'error',
           count(*) - count(person_id) FROM merge_persons
    UNION ALL
    SELECT 'int_person_merged', 'unique', 'email', 'error',
           count(email) FROM (SELECT email FROM merge_persons GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'int_person_merged', 'not_null', 'email', 'error',
           count(*) - count(email) FROM merge_persons
    UNION ALL
    SELECT 'mrt_attribution', 'unique_combination', 'touchpoint_key+opportunity_id', 'error',
           count(*) FROM (SELECT touchpoint_key, opportunity_id FROM attribute_linear GROUP BY ALL
           HAVING count(*) > 1)
    UNION ALL
    SELECT 'mrt_attribution', 'not_null', 'touchpoint_key', 'error',
           count(*) - count(touchpoint_key) FROM attribute_linear
    UNION ALL
    SELECT 'mrt_attribution', 'not_null', 'opportunity_id', 'error',
           count(*) - count(opportunity_id) FROM attribute_linear
    UNION ALL
    SELECT 'mrt_attribution', 'not_null', 'attribution_weight', 'error',
           count(*) - count(attribution_weight) FROM attribute_linear
    UNION ALL
    SELECT 'feat_person_scoring', 'unique_combination', 'person_id+as_of_date', 'error',
           count(*) FROM (SELECT person_id, as_of_date FROM person_features GROUP BY ALL HAVING
           count(*) > 1)
    UNION ALL
    SELECT 'feat_person_scoring', 'not_null', 'person_id', 'error',
           count(*) - count(person_id) FROM person_features
    UNION ALL
    SELECT 'feat_person_scoring', 'not_null', 'as_of_date', 'error',
           count(*) - count(as_of_date) FROM person_features
    UNION ALL
    SELECT 'feat_person_scoring', 'not_null', 'touchpoint_count_all', 'error',
           count(*) - count(touchpoint_count_all) FROM person_features
)
SELECT table_name, check_type, column_name, failures, if(failures = 0, 'pass', severity) AS status
FROM outcomes
