-- The earlier table, extended by the weeks after its last.
SELECT * FROM earlier_person_features
UNION ALL
SELECT * FROM recomputed_person_features
WHERE as_of_date > (SELECT ifnull(max(as_of_date), '-infinity'::DATE) FROM earlier_person_features)
