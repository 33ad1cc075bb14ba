-- Web touches from events whose source and medium were cleaned.
WITH web_event AS (
    SELECT * REPLACE (
        nullif(nullif(nullif(lower(trim(utm_source, ' ')), ''), 'none'), '(not set)') AS utm_source,
        nullif(nullif(nullif(lower(trim(utm_medium, ' ')), ''), 'none'), '(not set)') AS utm_medium)
    FROM main.web_event
)
SELECT * FROM ({{web_touches}})
