-- Linear credit under the account that each person had at the time of the touch.
WITH versions AS (
    SELECT person_id, account_id, valid_to,
           if(row_number() OVER (PARTITION BY person_id ORDER BY valid_from) = 1,
              '-infinity'::TIMESTAMP, valid_from) AS since
    FROM backfill_person_history
), placed AS (
    SELECT touchpoint_key, touch.person_id, touchpoint_at, person.account_id AS account_today,
           if(since IS NULL, person.account_id, versions.account_id) AS account_id
    FROM build_touchpoints AS touch
    JOIN build_persons AS person USING (person_id)
    LEFT JOIN versions ON versions.person_id = touch.person_id AND since <= touchpoint_at
                      AND touchpoint_at < ifnull(versions.valid_to, 'infinity'::TIMESTAMP)
)
SELECT touchpoint_key, opportunity_id, person_id, account_id, touchpoint_at,
       account_today IS DISTINCT FROM account_id AS has_moved,
       1 / count(*) OVER deal AS attribution_weight,
       deal_amount::DOUBLE / count(*) OVER deal AS attributed_revenue_amount
FROM placed JOIN build_opportunities USING (account_id)
WHERE touchpoint_at >= created_at - INTERVAL 180 DAY AND touchpoint_at < created_at
WINDOW deal AS (PARTITION BY opportunity_id)
