-- Whether each person becomes an MQL within 30 days of each feature date.
SELECT person_id, as_of_date,
       ifnull(transitioned_at > as_of_date AND transitioned_at <= as_of_date + 30, false)
           AS will_convert_to_mql_30d,
       ifnull(transitioned_at <= as_of_date, false) AS already_mql,
       as_of_date + 30 <= DATE '2025-01-01' AS is_mature
FROM person_features
LEFT JOIN (SELECT * FROM build_stage_transitions WHERE to_stage = 'MQL') USING (person_id)
