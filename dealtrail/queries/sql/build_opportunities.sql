-- The unified deal table.
SELECT md5(opportunity_id) AS opportunity_key, * EXCLUDE (owner_id, updated_at)
FROM stage_opportunities
