"""Staging layer: cast and rename each raw table's columns and drop soft-deleted CRM records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtrail.functions.text import normalize_email
from dealtrail.sources.raw import CRM, SEARCH_ADS, WEB

_CRM_AUDIT_EXPRS = ("created_date AS created_at", f"'{CRM}' AS source_system")
_OWNED_CRM_AUDIT_EXPRS = (
    "owner_id",
    "created_date AS created_at",
    "last_modified_date AS updated_at",
    f"'{CRM}' AS source_system",
)


def live(records: DataFrame) -> DataFrame:
    """Filter out soft-deleted CRM records and those with a null ``is_deleted`` flag."""
    return records.filter("is_deleted = false")


def stage_accounts(raw: DataFrame) -> DataFrame:
    """Stage non-deleted accounts."""
    return live(raw).selectExpr(
        "id AS account_id",
        "account_name",
        "account_type",
        "industry",
        "number_of_employees AS employee_count",
        "annual_revenue AS annual_revenue_amount",
        "website",
        "billing_country",
        *_OWNED_CRM_AUDIT_EXPRS,
    )


def stage_contacts(raw: DataFrame) -> DataFrame:
    """Stage non-deleted contacts, normalizing emails for matching."""
    contacts = live(raw).withColumn("email", normalize_email("email"))
    return contacts.selectExpr(
        "id AS contact_id",
        "account_id",
        "first_name",
        "last_name",
        "email",
        "title",
        "phone",
        "lead_source",
        *_OWNED_CRM_AUDIT_EXPRS,
    )


def stage_leads(raw: DataFrame) -> DataFrame:
    """Stage non-deleted leads, normalizing emails for matching."""
    leads = live(raw).withColumn("email", normalize_email("email"))
    return leads.selectExpr(
        "id AS lead_id",
        "first_name",
        "last_name",
        "email",
        "company AS company_name",
        "title",
        "phone",
        "status AS lead_status",
        "lead_source",
        "is_converted",
        "converted_contact_id",
        "converted_account_id",
        "converted_opportunity_id",
        "converted_date",
        *_OWNED_CRM_AUDIT_EXPRS,
    )


def stage_opportunities(raw: DataFrame) -> DataFrame:
    """Stage non-deleted opportunities."""
    return live(raw).selectExpr(
        "id AS opportunity_id",
        "account_id",
        "opportunity_name",
        "stage_name AS opportunity_stage",
        "amount AS deal_amount",
        "close_date",
        "probability",
        "is_closed",
        "is_won",
        "lead_source",
        *_OWNED_CRM_AUDIT_EXPRS,
    )


def stage_campaigns(raw: DataFrame) -> DataFrame:
    """Stage non-deleted CRM campaigns."""
    return live(raw).selectExpr(
        "id AS campaign_id",
        "campaign_name",
        "campaign_type",
        "status AS campaign_status",
        "start_date",
        "end_date",
        "is_active",
        "budgeted_cost AS budgeted_cost_amount",
        "actual_cost AS actual_cost_amount",
        *_CRM_AUDIT_EXPRS,
    )


def stage_campaign_members(raw: DataFrame) -> DataFrame:
    """Stage non-deleted campaign memberships."""
    return live(raw).selectExpr(
        "id AS campaign_member_id",
        "campaign_id",
        "lead_id",
        "contact_id",
        "status AS member_status",
        "has_responded",
        "first_responded_date AS first_responded_at",
        *_CRM_AUDIT_EXPRS,
    )


def stage_search_campaigns(raw: DataFrame) -> DataFrame:
    """Stage the full version history of search ad campaigns, casting ids to strings."""
    return raw.selectExpr(
        "CAST(id AS string) AS campaign_id",
        "updated_at",
        "CAST(customer_id AS string) AS customer_id",
        "campaign_name",
        "status AS campaign_status",
        "advertising_channel_type AS channel_type",
        "start_date",
        "end_date",
        f"'{SEARCH_ADS}' AS source_system",
    )


def stage_search_stats(raw: DataFrame) -> DataFrame:
    """Stage search ad metrics at source grain, converting micros to dollars without rounding."""
    return raw.selectExpr(
        "CAST(customer_id AS string) AS customer_id",
        "report_date",
        "CAST(campaign_id AS string) AS campaign_id",
        "clicks",
        "impressions",
        "CAST(cost_micros AS decimal(19,0)) * 0.000001BD AS spend_amount",
        "conversions AS conversions_count",
        "conversions_value AS conversions_value_amount",
        f"'{SEARCH_ADS}' AS source_system",
    )


def _parse_compact_date(date_str: Column) -> Column:
    """Parse a yyyyMMdd string as a date, returning null for other formats or invalid dates."""
    iso_date = F.concat_ws(
        "-", date_str.substr(1, 4), date_str.substr(5, 2), date_str.substr(7, 2)
    )
    return F.when(date_str.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def stage_web_events(raw: DataFrame, *keep: str) -> DataFrame:
    """Stage all web events, passing through the ``keep`` columns. Strings are not normalized."""
    return raw.withColumn(
        "event_date", _parse_compact_date(F.col("event_date"))
    ).selectExpr(
        "event_date",
        "event_timestamp AS event_at",
        "event_name",
        "user_pseudo_id",
        "user_id",
        "CAST(ga_session_id AS string) AS ga_session_id",
        "ga_session_number",
        "page_location",
        "page_title",
        "page_referrer",
        "engagement_time_msec",
        "utm_source",
        "utm_medium",
        "utm_campaign",
        "utm_content",
        "gclid",
        "geo_country",
        "geo_region",
        "geo_city",
        "device_category",
        "device_browser",
        "platform AS device_platform",
        f"'{WEB}' AS source_system",
        *keep,
    )


STAGING_FUNCTION_BY_TABLE = {
    "crm_account": stage_accounts,
    "crm_contact": stage_contacts,
    "crm_lead": stage_leads,
    "crm_opportunity": stage_opportunities,
    "crm_campaign": stage_campaigns,
    "crm_campaign_member": stage_campaign_members,
    "search_campaign_history": stage_search_campaigns,
    "search_campaign_stats": stage_search_stats,
    "web_event": stage_web_events,
}
