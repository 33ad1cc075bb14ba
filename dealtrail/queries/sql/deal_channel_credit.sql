-- Linear credit per deal and channel.
SELECT opportunity_id, channel_name, count(*) AS touch_count,
       sum(attribution_weight) AS attribution_weight,
       sum(attributed_revenue_amount) AS attributed_revenue_amount
FROM attribute_linear
GROUP BY opportunity_id, channel_name
