-- The versions that three runs see, and the credit rows of each current one.
WITH runs(run_time) AS (
    SELECT unnest(['2024-10-01 06:00', '2024-12-31 06:00', '2025-01-01 06:00']::TIMESTAMP[])
), known AS (
    SELECT DISTINCT ON (person_id, run_time) *
    FROM crm_person_change JOIN runs ON synced_at <= run_time
    ORDER BY person_id, run_time, system_modstamp DESC, change_id DESC
), recorded_states AS (
    SELECT person_id, run_time AS valid_from,
           if(change_id IS NULL, person.person_status, known.person_status) AS person_status,
           if(change_id IS NULL, person.title, known.title) AS title,
           if(change_id IS NULL, person.account_id, known.account_id) AS account_id
    FROM merge_persons AS person
    JOIN runs ON created_at <= run_time
    LEFT JOIN known USING (person_id, run_time)
)
SELECT person_key, person_id, version.account_id, email, first_name, last_name, version.title,
       version.person_status, lead_source, is_converted, converted_date AS converted_at,
       source_system, valid_from, valid_to, is_current,
       (SELECT count(*) FROM build_touchpoints AS touch
        JOIN build_opportunities AS deal
          ON touchpoint_at >= deal.created_at - INTERVAL 180 DAY AND touchpoint_at < deal.created_at
        WHERE version.is_current AND touch.person_id = version.person_id
          AND deal.account_id = version.account_id) AS credit_rows
FROM ({{backfill_person_history}}) AS version JOIN merge_persons USING (person_id)
