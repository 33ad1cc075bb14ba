-- Each cookie's first email, and the persons who have it.
WITH claims AS (
    SELECT DISTINCT ON (user_pseudo_id) user_pseudo_id, user_id, event_timestamp
    FROM web_event
    WHERE trim(user_id, ' ') <> ''
    ORDER BY user_pseudo_id, event_timestamp, user_id
)
SELECT user_pseudo_id, user_id AS email, event_timestamp AS first_identified_at, person_id
FROM claims LEFT JOIN merge_persons AS person ON person.email = lower(trim(user_id, ' '))
