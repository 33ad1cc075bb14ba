-- Engagement and open deals per account and date.
WITH seen AS (
    SELECT account_id, as_of_date, person_id, channel_id, age,
           row_number() OVER (PARTITION BY person_id, as_of_date ORDER BY age) = 1 AS is_latest
    FROM visible_touches JOIN build_persons USING (person_id) JOIN build_accounts USING (account_id)
), engagement AS (
    SELECT account_id, as_of_date, count(DISTINCT person_id) FILTER (age <= 30) AS active,
           count(*) FILTER (age <= 30) AS recent,
           count(*) FILTER (age BETWEEN 31 AND 60) AS earlier,
           count(DISTINCT channel_id) FILTER (age <= 30) AS channels,
           avg(age) FILTER (is_latest) AS idle_days
    FROM seen GROUP BY ALL
), open_deals AS (
    SELECT account_id, as_of_date, ifnull(sum(deal_amount), 0) AS amount
    FROM engagement JOIN build_opportunities USING (account_id)
    WHERE created_at < as_of_date AND (is_closed AND close_date < as_of_date) IS NOT TRUE
    GROUP BY ALL
)
SELECT account_id, as_of_date, active AS active_person_count_30d,
       recent AS total_touchpoint_count_30d, earlier AS total_touchpoint_count_prior_30d,
       recent - earlier AS engagement_momentum, channels AS distinct_channel_count_30d,
       (SELECT count(*) FROM build_persons AS person
        WHERE person.account_id = engagement.account_id
          AND valid_from < engagement.as_of_date) AS person_count,
       amount IS NOT NULL AS has_open_opportunity,
       ifnull(amount, 0)::DECIMAL(28,2) AS open_deal_amount, idle_days AS avg_days_since_last_touch
FROM engagement LEFT JOIN open_deals USING (account_id, as_of_date)
