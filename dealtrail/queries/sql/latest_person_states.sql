-- Each person's latest edit.
SELECT DISTINCT ON (person_id)
       person_id, change_id, person_status, title, account_id, system_modstamp
FROM crm_person_change
ORDER BY person_id, system_modstamp DESC, change_id DESC
