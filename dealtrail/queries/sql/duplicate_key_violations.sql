-- The values that occur more than once under four uniqueness rules.
SELECT check_name, key_value, second_value, count(*) AS row_count
FROM (
    SELECT 'person_email', email, NULL FROM merge_persons
    UNION ALL SELECT 'identity_cookie', user_pseudo_id, NULL FROM resolve_identity
    UNION ALL SELECT 'channel_id', channel_id, NULL FROM build_channels
    UNION ALL SELECT 'session', user_pseudo_id, ga_session_id FROM stitch_sessions
) AS held(check_name, key_value, second_value)
WHERE key_value IS NOT NULL OR check_name = 'session'
GROUP BY ALL
HAVING row_count > 1
