-- Every seventh day from the earliest touch up to the run date.
SELECT as_of_date
FROM (SELECT first_day + 7 * unnest(range((DATE '2025-01-01' - first_day) // 7 + 1))::INTEGER
                 AS as_of_date
      FROM (SELECT min(touchpoint_at)::DATE AS first_day FROM build_touchpoints))
WHERE as_of_date <= DATE '2025-01-01'
