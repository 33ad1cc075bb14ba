-- Daily credits against the mean of the active days in the week before.
WITH daily AS (
    SELECT start_time::DATE AS usage_date, warehouse_name,
           sum(credits_used)::DECIMAL(28,6) AS credits_used
    FROM compute_usage GROUP BY ALL
)
SELECT today.*, avg(earlier.credits_used) AS avg_7d,
       ifnull(today.credits_used * count(earlier.credits_used) > 2 * sum(earlier.credits_used),
              false) AS is_spike
FROM daily AS today
LEFT JOIN daily AS earlier ON earlier.warehouse_name = today.warehouse_name
                          AND today.usage_date - earlier.usage_date BETWEEN 1 AND 7
WHERE today.usage_date >= DATE '2024-12-02'
GROUP BY today.usage_date, today.warehouse_name, today.credits_used
