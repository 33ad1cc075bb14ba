-- Today's features on the dates of the earlier table.
WITH stored_calendar AS (
    SELECT first_day + 7 * unnest(range((DATE '2025-01-01' - first_day) // 7 + 1))::INTEGER
               AS as_of_date
    FROM (SELECT ifnull(min(as_of_date), (SELECT min(as_of_date) FROM feature_calendar))
                     AS first_day
          FROM earlier_person_features)
), recomputed AS (
    WITH feature_calendar AS (SELECT * FROM stored_calendar WHERE as_of_date <= DATE '2025-01-01')
    SELECT * FROM ({{person_features}})
)
SELECT *, TIMESTAMP '2025-01-01 06:00:00' AS inserted_at, inserted_at AS updated_at
FROM recomputed
