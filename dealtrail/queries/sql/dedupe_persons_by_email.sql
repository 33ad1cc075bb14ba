-- Each person beside the survivor among those with the same email.
WITH records AS (
    SELECT *, CASE WHEN coalesce(email, '') = '' THEN person_id END AS loner,
           person_id IN (SELECT id FROM crm_lead) AS is_lead
    FROM merge_persons
)
SELECT person_id, email, first_value(person_id) OVER by_rank AS surviving_person_id,
       row_number() OVER by_rank = 1 AS is_survivor,
       first_value(account_id) OVER by_rank AS account_id,
       first_value(lead_source) OVER by_age AS lead_source,
       count(*) OVER (PARTITION BY email, loner) AS record_count
FROM records
WINDOW by_rank AS (PARTITION BY email, loner ORDER BY is_lead, created_at, person_id),
       by_age AS (PARTITION BY email, loner ORDER BY created_at, person_id)
