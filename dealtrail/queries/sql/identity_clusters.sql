-- Every cookie and email under the least cookie that can be reached from it.
WITH RECURSIVE links AS (
    SELECT DISTINCT user_pseudo_id AS cookie, lower(trim(user_id, ' ')) AS email
    FROM web_event
    WHERE user_pseudo_id IS NOT NULL AND trim(user_id, ' ') <> ''
), reached(cookie, origin) AS (
    SELECT cookie, cookie FROM links
    UNION
    SELECT there.cookie, origin
    FROM reached JOIN links AS here USING (cookie) JOIN links AS there ON there.email = here.email
    WHERE origin < there.cookie
), nodes AS (
    SELECT 'cookie' AS node_type, cookie AS node_value, min(origin) AS cluster_id
    FROM reached GROUP BY cookie
    UNION ALL
    SELECT 'email', email, min(origin) FROM reached JOIN links USING (cookie) GROUP BY email
)
SELECT *, count(*) FILTER (node_type = 'cookie') OVER (PARTITION BY cluster_id) AS cookie_count,
       count(*) FILTER (node_type = 'email') OVER (PARTITION BY cluster_id) AS email_count
FROM nodes
