-- Each touch once for every feature date after it, with its age in calendar days.
SELECT *, as_of_date - touchpoint_at::DATE AS age
FROM distinct_touches JOIN feature_calendar ON touchpoint_at < as_of_date
