-- A version for each state that differs from the one before.
WITH opened AS (
    SELECT * FROM recorded_states
    QUALIFY [person_status, title, account_id] IS DISTINCT FROM
        lag([person_status, title, account_id]) OVER (PARTITION BY person_id ORDER BY valid_from)
)
SELECT md5(person_id || strftime(valid_from, '-%Y-%m-%d %H:%M:%S.%f')) AS person_key, *,
       lead(valid_from) OVER (PARTITION BY person_id ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current
FROM opened
