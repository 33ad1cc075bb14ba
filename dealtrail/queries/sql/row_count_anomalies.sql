-- Daily row counts against the mean of the seven days before.
WITH dated(table_name, check_date) AS (
    SELECT 'web_event', event_timestamp::DATE FROM web_event
    UNION ALL SELECT 'search_campaign_stats', report_date FROM search_campaign_stats
    UNION ALL SELECT 'unf_touchpoint', touchpoint_at::DATE FROM build_touchpoints
), calendar AS (
    SELECT table_name,
           unnest(generate_series(min(check_date), max(check_date), INTERVAL 1 DAY))::DATE
               AS check_date
    FROM dated GROUP BY table_name
), counted AS (
    SELECT table_name, check_date, count(dated.table_name) AS row_count,
           sum(row_count) OVER week_before AS earlier_rows,
           count(*) OVER week_before AS earlier_days
    FROM calendar LEFT JOIN dated USING (table_name, check_date)
    GROUP BY table_name, check_date
    WINDOW week_before AS (
        PARTITION BY table_name ORDER BY check_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT table_name, check_date, row_count, earlier_rows / earlier_days AS avg_7d,
       (row_count - avg_7d) / nullif(avg_7d, 0) AS deviation,
       ifnull(round(abs(deviation), 12) > 0.3, false) AS is_anomaly
FROM counted
