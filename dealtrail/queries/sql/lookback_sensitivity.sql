-- Linear credit per channel under four lookbacks.
WITH windows AS (
    SELECT *, unnest([30, 90, 180, 365]) AS lookback_days FROM build_opportunities
), pairs AS (
    SELECT lookback_days, channel_name, opportunity_id, deal_amount,
           count(*) OVER (PARTITION BY lookback_days, opportunity_id) AS n
    FROM build_touchpoints JOIN windows USING (account_id) JOIN channel_labels USING (channel_id)
    WHERE touchpoint_at >= created_at - to_days(lookback_days) AND touchpoint_at < created_at
)
SELECT lookback_days, channel_name, count(*) AS credit_rows,
       count(DISTINCT opportunity_id) AS deal_count, sum(1 / n) AS deal_equivalents,
       ifnull(sum(deal_amount::DOUBLE / n), 0) AS credited_amount
FROM pairs
GROUP BY ALL
