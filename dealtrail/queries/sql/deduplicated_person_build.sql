-- The survivors' features, from the touches of everyone who shares their email.
WITH survivors AS (SELECT * FROM dedupe_persons_by_email),
moved_web AS (
    SELECT touch.* REPLACE (ifnull(surviving_person_id, touch.person_id) AS person_id)
    FROM cleaned_web_touches AS touch LEFT JOIN survivors USING (person_id)
), moved_crm AS (
    SELECT touch.* REPLACE (ifnull(surviving_person_id, touch.person_id) AS person_id)
    FROM crm_touches AS touch LEFT JOIN survivors USING (person_id)
), weeks AS (
    WITH web_touches AS (SELECT * FROM moved_web), crm_touches AS (SELECT * FROM moved_crm),
    build_persons AS (
        SELECT person_id, lead_source, NULL AS person_status FROM survivors WHERE is_survivor
    )
    SELECT * FROM ({{person_features}})
)
SELECT weeks.* REPLACE (
           if(own.person_id IS NULL, as_lead.person_status, own.person_status) AS person_status)
FROM weeks
JOIN merge_persons AS person USING (person_id)
ASOF LEFT JOIN backfill_person_history AS own
  ON own.person_id = weeks.person_id AND own.valid_from < as_of_date::TIMESTAMP
ASOF LEFT JOIN backfill_person_history AS as_lead
  ON as_lead.person_id = original_lead_id AND as_lead.valid_from < as_of_date::TIMESTAMP
