-- Each person's estimated lifecycle steps.
WITH steps AS (
    SELECT person_id, unnest(['None', 'New', 'MQL']) AS from_stage,
           unnest(['New', 'MQL', 'Qualified']) AS to_stage,
           unnest(CASE WHEN is_converted THEN [
               valid_from,
               valid_from + to_days(round((converted_at - valid_from::DATE) * 0.5)::INTEGER),
               converted_at::TIMESTAMP]
           WHEN person_status = 'Qualified' THEN [valid_from, valid_from, valid_from]
           WHEN person_status = 'MQL' THEN [valid_from, valid_from]
           ELSE [valid_from] END) AS transitioned_at
    FROM build_persons
)
SELECT md5(concat_ws('-', person_id, from_stage, to_stage,
                     strftime(transitioned_at, '%Y-%m-%d %H:%M:%S.%f'))) AS transition_key, *
FROM steps
WHERE transitioned_at IS NOT NULL
