-- The status changes among each person's versions.
WITH changes AS (
    SELECT person_id, person_status, valid_from,
           lag(person_status) OVER (PARTITION BY person_id ORDER BY valid_from) AS left_behind
    FROM backfill_person_history
    WHERE person_status IS NOT NULL
    QUALIFY left_behind IS DISTINCT FROM person_status
)
SELECT person_id, ifnull(left_behind, 'None') AS from_stage, person_status AS to_stage,
       valid_from AS transitioned_at,
       valid_from::DATE - lag(valid_from::DATE) OVER (PARTITION BY person_id ORDER BY valid_from)
           AS days_in_previous_stage
FROM changes
