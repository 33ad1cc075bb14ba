-- Each campaign with the CRM campaigns that share its link tag.
WITH tagged AS (
    SELECT platform, campaign_id, lower(replace(campaign_name, ' ', '-')) AS slug
    FROM union_campaigns
)
SELECT ad.platform, ad.campaign_id, ad.slug, count(crm.campaign_id) AS candidate_count,
       min(crm.campaign_id) AS crm_campaign_id,
       ifnull(crm_campaign_id, ad.campaign_id) AS unified_campaign_id
FROM tagged AS ad
LEFT JOIN tagged AS crm ON crm.slug = ad.slug AND crm.slug <> ''
                       AND crm.platform = 'salesforce' AND ad.platform <> 'salesforce'
GROUP BY ad.platform, ad.campaign_id, ad.slug
