-- The share of nulls in every source column.
WITH counted(table_name, row_count, column_name, filled) AS (
    SELECT 'crm_account', *
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM crm_account WHERE NOT is_deleted)
         UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE n)))
    UNION ALL
    SELECT 'crm_contact', *
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM crm_contact WHERE NOT is_deleted)
         UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE n)))
    UNION ALL
    SELECT 'crm_lead', *
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM crm_lead WHERE NOT is_deleted)
         UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE n)))
    UNION ALL
    SELECT 'crm_opportunity', *
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM crm_opportunity WHERE NOT is_deleted)
         UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE n)))
    UNION ALL
    SELECT 'crm_campaign', *
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM crm_campaign WHERE NOT is_deleted)
         UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE n)))
    UNION ALL
    SELECT 'crm_campaign_member', *
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM crm_campaign_member WHERE NOT is_deleted)
         UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE n)))
    UNION ALL
    SELECT 'search_campaign_history', *
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM search_campaign_history)
         UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE n)))
    UNION ALL
    SELECT 'search_campaign_stats', *
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM search_campaign_stats)
         UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE n)))
    UNION ALL
    SELECT 'web_event', *
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM web_event)
         UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE n)))
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count,
       null_count / nullif(row_count, 0) AS null_rate, 20 * null_count > row_count AS is_flagged
FROM counted
