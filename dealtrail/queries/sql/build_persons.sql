-- The unified person table.
SELECT md5(person_id || strftime(created_at, '-%Y-%m-%d %H:%M:%S.%f')) AS person_key, person_id,
       account_id, email, first_name, last_name, title, person_status, lead_source, is_converted,
       converted_date AS converted_at, source_system, created_at AS valid_from,
       NULL::TIMESTAMP AS valid_to, true AS is_current
FROM merge_persons
