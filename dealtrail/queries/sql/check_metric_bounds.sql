-- Six rules on the two marts.
WITH measured(mart, metric, is_checked, value) AS (
    SELECT 'campaign_roi', 'roi', total_spend_amount > 0, roi FROM campaign_roi
    UNION ALL
    SELECT 'campaign_roi', 'click_through_rate', click_through_rate IS NOT NULL, click_through_rate
    FROM campaign_roi
    UNION ALL
    SELECT 'campaign_roi', unnest(['roi', 'click_through_rate']), false, NULL
    UNION ALL
    SELECT 'channel_conversion', metric, value IS NOT NULL, value
    FROM (SELECT * FROM channel_conversion UNION ALL BY NAME SELECT NULL AS channel_name)
         UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS('_rate$')))
)
SELECT mart, metric, count(*) FILTER (is_checked) AS checked_rows,
       count(*) FILTER (is_checked AND if(metric = 'roi', value IS NULL, value < 0 OR value > 1))
           AS violations,
       min(value) FILTER (is_checked) AS min_value, max(value) FILTER (is_checked) AS max_value,
       if(violations = 0, 'pass', 'error') AS status
FROM measured
GROUP BY mart, metric
