-- The versions that four quarterly snapshots see.
WITH runs(run_time) AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-04-01 06:00:00', TIMESTAMP '2025-01-01 06:00:00',
                                  INTERVAL 3 MONTH))
), recorded_states AS (
    SELECT DISTINCT ON (person_id, run_time)
           person_id, person_status, title, account_id, run_time AS valid_from
    FROM crm_person_change JOIN runs ON synced_at <= run_time
    ORDER BY person_id, run_time, system_modstamp DESC, change_id DESC
)
SELECT * FROM ({{backfill_person_history}})
