-- The features from touches and statuses that were known on each date.
WITH known_touches AS (
    SELECT * FROM visible_touches WHERE touchpoint_source = 'salesforce' OR known_at < as_of_date
), known_features AS (
    WITH visible_touches AS (SELECT * FROM known_touches)
    SELECT * FROM ({{person_features}})
)
SELECT known.* REPLACE (
           if(own.person_id IS NULL, as_lead.person_status, own.person_status) AS person_status)
FROM known_features AS known
JOIN merge_persons AS person USING (person_id)
ASOF LEFT JOIN backfill_person_history AS own
  ON own.person_id = known.person_id AND own.valid_from < as_of_date::TIMESTAMP
ASOF LEFT JOIN backfill_person_history AS as_lead
  ON as_lead.person_id = original_lead_id AND as_lead.valid_from < as_of_date::TIMESTAMP
