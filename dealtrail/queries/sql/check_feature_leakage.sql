-- Stored feature values that differ from a recount.
WITH recounts AS (
    SELECT stored.person_id, as_of_date,
           [touchpoint_count_30d, form_submit_count_all, has_demo_request::BIGINT] AS written,
           [count(*) FILTER (touchpoint_at >= as_of_date - 30),
            count(*) FILTER (touchpoint_type = 'form_submit'),
            least(count(*) FILTER (touchpoint_type = 'demo_request'), 1)] AS counted
    FROM person_features_incremental AS stored
    LEFT JOIN build_touchpoints AS touch
           ON touch.person_id = stored.person_id AND touchpoint_at < as_of_date
    GROUP BY ALL
), compared AS (
    SELECT person_id, as_of_date,
           unnest(['touchpoint_count_30d', 'form_submit_count_all', 'has_demo_request'])
               AS failed_column,
           unnest(written) AS reported, unnest(counted) AS actual
    FROM recounts
)
SELECT * FROM compared WHERE reported <> actual
