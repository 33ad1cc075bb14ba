-- The funnel per channel and month of first touch.
WITH members AS (
    SELECT person_id, channel_name, channel_group, touchpoint_at::DATE AS arrival,
           date_trunc('month', touchpoint_at)::DATE AS period_start_date,
           (SELECT min(transitioned_at)::DATE FROM build_stage_transitions AS step
            WHERE step.person_id = touch.person_id AND to_stage = 'MQL') AS mql_day,
           (SELECT min(transitioned_at) FROM build_stage_transitions AS step
            WHERE step.person_id = touch.person_id AND to_stage = 'Qualified') AS qualified_at,
           (SELECT min(created_at)::DATE
            FROM attribute_linear AS credit JOIN build_opportunities USING (opportunity_id)
            WHERE credit.person_id = touch.person_id) AS deal_day
    FROM build_touchpoints AS touch JOIN channel_labels USING (channel_id)
    WHERE touchpoint_sequence = 1 AND person_id IN (SELECT person_id FROM build_persons)
), people AS (
    SELECT channel_name, channel_group, period_start_date, count(*) AS new_leads_count,
           count(mql_day) AS mql_count, count(qualified_at) AS sql_count,
           avg(mql_day - arrival) AS to_mql, avg(deal_day - arrival) AS to_deal
    FROM members GROUP BY ALL
), deals AS (
    SELECT members.channel_name, period_start_date, count(DISTINCT opportunity_id) AS opened,
           count(DISTINCT opportunity_id) FILTER (is_won) AS won
    FROM members JOIN attribute_linear USING (person_id) GROUP BY ALL
)
SELECT channel_name, channel_group, period_start_date,
       last_day(period_start_date) AS period_end_date, new_leads_count, mql_count, sql_count,
       ifnull(opened, 0) AS opportunity_count, ifnull(won, 0) AS closed_won_count,
       mql_count / new_leads_count AS lead_to_mql_rate,
       sql_count / nullif(mql_count, 0) AS mql_to_sql_rate,
       opportunity_count / nullif(sql_count, 0) AS sql_to_opportunity_rate,
       won / opened AS opportunity_to_closed_won_rate, to_mql AS avg_days_to_mql,
       to_deal AS avg_days_to_opportunity
FROM people LEFT JOIN deals USING (channel_name, period_start_date)
