-- Percentiles of the days from touch to deal.
SELECT ifnull(channel_name, 'all') AS channel_name, count(*) AS credit_rows,
       min(days_to_opportunity) AS min_days, max(days_to_opportunity) AS max_days,
       quantile_disc(days_to_opportunity, 0.5) AS p50_days,
       quantile_disc(days_to_opportunity, 0.9) AS p90_days,
       quantile_disc(days_to_opportunity, 0.99) AS p99_days
FROM attribute_linear
GROUP BY ROLLUP (attribute_linear.channel_name)
HAVING count(*) > 0
