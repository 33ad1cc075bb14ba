-- Deals per sequence of channels.
WITH appearances AS (
    SELECT *, count(*) OVER (PARTITION BY opportunity_id) AS touches
    FROM attribute_linear
    QUALIFY 1 = row_number() OVER (
        PARTITION BY opportunity_id, channel_name ORDER BY touchpoint_at, touchpoint_key)
), journeys AS (
    SELECT opportunity_id, deal_amount, is_closed, is_won, touches, count(*) AS channel_count,
           string_agg(channel_name, ' > ' ORDER BY touchpoint_at, touchpoint_key) AS channel_path
    FROM appearances
    GROUP BY ALL
)
SELECT channel_path, channel_count, count(*) AS deal_count,
       count(*) FILTER (is_closed) AS closed_count,
       count(*) FILTER (is_closed AND is_won) AS won_count,
       won_count / nullif(closed_count, 0) AS win_rate,
       ifnull(sum(deal_amount), 0)::DECIMAL(28,2) AS total_amount, avg(touches) AS avg_touches
FROM journeys
GROUP BY channel_path, channel_count
