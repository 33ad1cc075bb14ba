-- The last edit of each person at each moment.
SELECT DISTINCT ON (person_id, system_modstamp)
       person_id, person_status, title, account_id, system_modstamp AS valid_from
FROM crm_person_change
ORDER BY person_id, system_modstamp, change_id DESC
