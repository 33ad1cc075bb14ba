-- The one name and group of each channel id.
SELECT DISTINCT ON (channel_id) channel_id, channel_name, channel_group
FROM build_channels
ORDER BY channel_id, utm_medium DESC NULLS FIRST, utm_source DESC NULLS FIRST
