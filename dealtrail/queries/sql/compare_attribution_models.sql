-- Each channel's credit under six models.
WITH credit AS (
    SELECT * FROM attribute_by_every_model
    UNION ALL BY NAME
    SELECT opportunity_id, channel_id, unnest(['first_touch', 'last_touch']) AS attribution_model
    FROM attribute_linear
), totals AS (
    SELECT attribution_model, channel_name, ifnull(sum(attribution_weight), 0) AS deal_equivalents,
           ifnull(sum(attributed_revenue_amount), 0) AS credited_amount,
           ifnull(sum(attributed_revenue_amount) FILTER (is_won), 0) AS won_amount
    FROM credit JOIN channel_labels USING (channel_id)
    JOIN build_opportunities USING (opportunity_id)
    GROUP BY ALL
)
SELECT *, credited_amount / nullif(sum(credited_amount) OVER (PARTITION BY attribution_model), 0)
              AS credit_share
FROM totals
