-- The version of the person, or else of their lead, that each touch falls into.
WITH candidates AS (
    SELECT touchpoint_key, person_id, touchpoint_at,
           unnest([person_id, original_lead_id]) AS record_id, unnest([1, 2]) AS preference
    FROM build_touchpoints LEFT JOIN merge_persons USING (person_id)
)
SELECT DISTINCT ON (touchpoint_key)
       touchpoint_key, candidates.person_id, touchpoint_at, held.person_id AS version_person_id,
       valid_from, person_status, title, account_id
FROM candidates
LEFT JOIN backfill_person_history AS held
       ON held.person_id = record_id AND valid_from <= touchpoint_at
      AND touchpoint_at < ifnull(valid_to, 'infinity'::TIMESTAMP)
ORDER BY touchpoint_key, held.person_id IS NULL, preference
