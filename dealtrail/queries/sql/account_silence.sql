-- The rows that the churn model scores, with what really happened.
SELECT account_id, as_of_date,
       NOT EXISTS (SELECT * FROM build_touchpoints AS touch
                   WHERE touch.account_id = signal.account_id
                     AND touchpoint_at >= as_of_date AND touchpoint_at < as_of_date + 30)
           AS went_silent,
       total_touchpoint_count_30d
FROM account_signals AS signal
WHERE total_touchpoint_count_30d > 0 AND as_of_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-02'
