"""Schemas and readers for raw source tables. Schemas are declared, never inferred."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from dealtrail.functions.times import timestamp_literal

RawSource = Callable[[str], DataFrame]
"""A callable that returns a raw table by name, such as ``spark.table`` for catalog tables."""

_CRM_AUDIT_DDL = (
    "created_date timestamp_ntz, system_modstamp timestamp_ntz, is_deleted boolean"
)
_OWNED_CRM_AUDIT_DDL = """
    owner_id string, created_date timestamp_ntz, last_modified_date timestamp_ntz,
    system_modstamp timestamp_ntz, is_deleted boolean"""

RAW_SCHEMAS = {
    "crm_account": f"""
        id string, account_name string, account_type string, industry string,
        number_of_employees bigint, annual_revenue decimal(18,2), website string,
        billing_country string, {_OWNED_CRM_AUDIT_DDL}""",
    "crm_contact": f"""
        id string, account_id string, first_name string, last_name string, email string,
        title string, phone string, lead_source string, {_OWNED_CRM_AUDIT_DDL}""",
    "crm_lead": f"""
        id string, first_name string, last_name string, email string, company string,
        title string, phone string, status string, lead_source string, is_converted boolean,
        converted_contact_id string, converted_account_id string,
        converted_opportunity_id string, converted_date date, {_OWNED_CRM_AUDIT_DDL}""",
    "crm_opportunity": f"""
        id string, account_id string, opportunity_name string, stage_name string,
        amount decimal(18,2), close_date date, probability decimal(5,2), is_closed boolean,
        is_won boolean, lead_source string, {_OWNED_CRM_AUDIT_DDL}""",
    "crm_campaign": f"""
        id string, campaign_name string, campaign_type string, status string, start_date date,
        end_date date, is_active boolean, budgeted_cost decimal(18,2),
        actual_cost decimal(18,2), {_CRM_AUDIT_DDL}""",
    "crm_campaign_member": f"""
        id string, campaign_id string, lead_id string, contact_id string, status string,
        has_responded boolean, first_responded_date timestamp_ntz, {_CRM_AUDIT_DDL}""",
    "crm_person_change": """
        change_id bigint, person_id string, person_status string, title string,
        account_id string, system_modstamp timestamp_ntz, synced_at timestamp_ntz""",
    "search_campaign_history": """
        id bigint, updated_at timestamp_ntz, customer_id bigint, campaign_name string,
        status string, advertising_channel_type string, start_date date, end_date date""",
    "search_campaign_stats": """
        customer_id bigint, report_date date, campaign_id bigint, clicks bigint,
        impressions bigint, cost_micros bigint, conversions decimal(18,6),
        conversions_value decimal(18,6), synced_at timestamp_ntz""",
    "social_ad_feed": """
        file_name string, line_number bigint, feed string, line_text string,
        synced_at timestamp_ntz""",
    "web_event": """
        event_date string, event_timestamp timestamp_ntz, event_name string,
        user_pseudo_id string, user_id string, ga_session_id bigint, ga_session_number bigint,
        page_location string, page_title string, page_referrer string,
        engagement_time_msec bigint, utm_source string, utm_medium string, utm_campaign string,
        utm_content string, gclid string, geo_country string, geo_region string,
        geo_city string, device_category string, device_browser string, platform string,
        synced_at timestamp_ntz""",
    "compute_usage": "start_time timestamp_ntz, warehouse_name string, credits_used decimal(18,6)",
}

CRM_TABLES = (
    "crm_account",
    "crm_contact",
    "crm_lead",
    "crm_opportunity",
    "crm_campaign",
    "crm_campaign_member",
)

# Values of the source_system and platform columns.
CRM = "salesforce"
SEARCH_ADS = "google_ads"
LINKEDIN_ADS = "linkedin_ads"
META_ADS = "meta_ads"
WEB = "ga4"

# The nine input tables of the daily build, mapped to their source systems.
SOURCE_SYSTEMS = {
    **dict.fromkeys(CRM_TABLES, CRM),
    "search_campaign_history": SEARCH_ADS,
    "search_campaign_stats": SEARCH_ADS,
    "web_event": WEB,
}
CORE_TABLES = tuple(SOURCE_SYSTEMS)


def parquet_source(spark: SparkSession, data_dir: str) -> RawSource:
    """Return a source that reads each table from the file or folder ``data_dir/NAME.parquet``."""

    @cache
    def read_table(name: str) -> DataFrame:
        return spark.read.schema(RAW_SCHEMAS[name]).parquet(
            f"{data_dir}/{name}.parquet"
        )

    return read_table


def source_as_of(source: RawSource, cutoff: datetime) -> RawSource:
    """Return a source that excludes rows synced after ``cutoff``, to replay a past run.

    Tables without a ``synced_at`` column are returned unfiltered.
    """

    def read_table(name: str) -> DataFrame:
        df = source(name)
        return (
            df.filter(df.synced_at <= timestamp_literal(cutoff))
            if "synced_at" in df.columns
            else df
        )

    return read_table
