-- How each deal's account's touches fall around its window.
WITH counted AS (
    SELECT opportunity_id, account_id, deal_amount,
           count(*) FILTER (touchpoint_at >= created_at - INTERVAL 180 DAY
                            AND touchpoint_at < created_at) AS eligible_touches,
           count(*) FILTER (touchpoint_at < created_at - INTERVAL 180 DAY) AS too_old_touches,
           count(*) FILTER (touchpoint_at >= created_at) AS later_touches
    FROM build_opportunities LEFT JOIN build_touchpoints USING (account_id)
    GROUP BY ALL
)
SELECT opportunity_id, deal_amount, ifnull(staff, 0) AS person_count, eligible_touches,
       too_old_touches, later_touches,
       CASE WHEN eligible_touches > 0 THEN 'credited' WHEN account_id IS NULL THEN 'no_account'
            WHEN staff IS NULL THEN 'no_persons'
            WHEN too_old_touches + later_touches = 0 THEN 'no_touches'
            ELSE 'outside_window' END AS outcome
FROM counted
LEFT JOIN (SELECT account_id, count(*) AS staff FROM build_persons GROUP BY ALL) USING (account_id)
