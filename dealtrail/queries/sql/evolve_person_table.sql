-- Version 2 of the person table.
SELECT *, title AS job_title, NULL::BIGINT AS engagement_score FROM build_persons
