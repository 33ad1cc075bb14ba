-- Each person's web touches in the 30 days before every Monday.
SELECT person_id, as_of_date, count(*) AS touch_count,
       count(*) FILTER (NOT is_conversion) AS page_view_count,
       count(*) FILTER (is_conversion) AS conversion_count, max(touchpoint_at) AS last_touch_at
FROM (SELECT *, touchpoint_at::DATE + unnest(generate_series(1, 30))::INTEGER AS as_of_date
      FROM web_touches WHERE person_id IS NOT NULL)
WHERE isodow(as_of_date) = 1
GROUP BY ALL
