-- Every source and medium, with its channel.
WITH tags AS (
    SELECT utm_source, utm_medium FROM web_event UNION SELECT NULL, NULL
), mediums(utm_medium, name, family) AS (
    VALUES ('cpc', 'Paid Search', 'Paid'), ('ppc', 'Paid Search', 'Paid'),
           ('paid_social', 'Paid Social', 'Paid'), ('email', 'Email', 'Owned'),
           ('organic', 'Organic Search', 'Earned'), ('referral', 'Referral', 'Earned'),
           ('social', 'Organic Social', 'Earned')
)
SELECT md5(ifnull(utm_source, '__null__') || '-' || ifnull(utm_medium, '__null__')) AS channel_key,
       lower(ifnull(utm_source, 'none') || '__' || ifnull(utm_medium, 'none')) AS channel_id,
       if(ifnull(utm_source, utm_medium) IS NULL, 'Direct', ifnull(name, 'Other')) AS channel_name,
       utm_source, utm_medium,
       if(channel_name = 'Direct', 'Direct', ifnull(family, 'Earned')) AS channel_group
FROM tags LEFT JOIN mediums USING (utm_medium)
