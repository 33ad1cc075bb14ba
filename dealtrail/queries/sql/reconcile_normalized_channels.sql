-- Channel credit with tags as they came and with cleaned tags.
WITH cleaned AS (
    WITH web_event AS (
        SELECT * REPLACE (
            nullif(nullif(nullif(lower(trim(utm_source, ' ')), ''), 'none'), '(not set)')
                AS utm_source,
            nullif(nullif(nullif(lower(trim(utm_medium, ' ')), ''), 'none'), '(not set)')
                AS utm_medium)
        FROM main.web_event
    )
    SELECT * FROM ({{channel_credit}})
)
SELECT channel_name, ifnull(kept.credit_rows, 0) AS old_rows,
       ifnull(cleaned.credit_rows, 0) AS new_rows, ifnull(kept.credited_amount, 0) AS old_amount,
       ifnull(cleaned.credited_amount, 0) AS new_amount,
       abs(new_amount - old_amount) <= 0.02 * abs(old_amount) AS within_tolerance
FROM channel_credit AS kept FULL JOIN cleaned USING (channel_name)
