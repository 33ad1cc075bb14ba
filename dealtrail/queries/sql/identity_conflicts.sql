-- The other emails seen on each cookie.
WITH winners AS (
    SELECT DISTINCT user_pseudo_id, lower(trim(email, ' ')) AS winning_email, first_identified_at
    FROM resolve_identity
)
SELECT user_pseudo_id, lower(trim(user_id, ' ')) AS losing_email, winning_email,
       first_identified_at, min(event_timestamp) AS first_seen_at, count(*) AS event_count
FROM web_event JOIN winners USING (user_pseudo_id)
WHERE losing_email NOT IN ('', winning_email)
GROUP BY ALL
