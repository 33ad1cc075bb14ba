-- The earlier table, with the rows replaced or added that differ from 2024-09-01 on.
WITH changed AS (
    SELECT * EXCLUDE (inserted_at, updated_at) FROM recomputed_person_features
    WHERE as_of_date >= DATE '2024-09-01'
    EXCEPT
    SELECT * EXCLUDE (inserted_at, updated_at) FROM earlier_person_features
)
SELECT * FROM earlier_person_features ANTI JOIN changed USING (person_id, as_of_date)
UNION ALL
SELECT * FROM recomputed_person_features SEMI JOIN changed USING (person_id, as_of_date)
