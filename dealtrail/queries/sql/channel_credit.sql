-- Linear credit per channel.
SELECT channel_name, count(*) AS credit_rows, count(DISTINCT touchpoint_key) AS touch_count,
       count(DISTINCT opportunity_id) AS deal_count, sum(attribution_weight) AS deal_equivalents,
       ifnull(sum(attributed_revenue_amount), 0) AS credited_amount,
       ifnull(sum(attributed_revenue_amount) FILTER (is_won), 0) AS won_amount,
       ifnull(sum(attributed_revenue_amount) FILTER (NOT is_closed), 0) AS open_amount,
       ifnull(sum(attributed_revenue_amount) FILTER (is_closed AND NOT is_won), 0) AS lost_amount
FROM attribute_linear
GROUP BY channel_name
