-- The feature table as the run of 2024-10-01 wrote it.
WITH web_event AS (SELECT * FROM main.web_event WHERE synced_at <= TIMESTAMP '2024-10-01 06:00:00')
SELECT *, TIMESTAMP '2024-10-01 06:00:00' AS inserted_at, inserted_at AS updated_at
FROM ({{person_features}})
WHERE as_of_date <= DATE '2024-10-01'
