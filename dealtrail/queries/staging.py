"""Queries over the staging layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealtrail.plans.models import STAGING_VIEWS, Models
from dealtrail.quality.monitors import reconcile_staging
from dealtrail.sources.raw import parquet_source
from dealtrail.sources.social_feeds import stage_feeds
from dealtrail.sources.tables import Warehouse


def stage_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted CRM accounts with staging column names."""
    return Models.from_parquet(spark, data_dir).staged("crm_account")


def stage_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted CRM contacts with emails normalized for matching."""
    return Models.from_parquet(spark, data_dir).staged("crm_contact")


def stage_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted CRM leads with emails normalized for matching."""
    return Models.from_parquet(spark, data_dir).staged("crm_lead")


def stage_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted CRM opportunities with staging column names."""
    return Models.from_parquet(spark, data_dir).staged("crm_opportunity")


def stage_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted CRM campaigns with budgeted and actual cost."""
    return Models.from_parquet(spark, data_dir).staged("crm_campaign")


def stage_campaign_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted CRM campaign memberships for leads and contacts."""
    return Models.from_parquet(spark, data_dir).staged("crm_campaign_member")


def stage_search_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full version history of search-ad campaigns, with IDs cast to strings."""
    return Models.from_parquet(spark, data_dir).staged("search_campaign_history")


def stage_search_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all search-ad metric rows, with cost converted to exact dollar amounts."""
    return Models.from_parquet(spark, data_dir).staged("search_campaign_stats")


def stage_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all web events, with columns cast and renamed for downstream models."""
    return Models.from_parquet(spark, data_dir).events


def publish_staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the nine staging views for SQL queries and reconcile each with its raw table."""
    models = Models.from_parquet(spark, data_dir)
    models.publish_views()
    return reconcile_staging(models.raw, STAGING_VIEWS, spark.table)


def validate_social_feeds(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage valid social-ad feed lines, quarantine invalid ones and return validation results."""
    lines_df = parquet_source(spark, data_dir)("social_ad_feed")
    validated_df = stage_feeds(lines_df, Warehouse(spark, target))
    return validated_df.select(
        "file_name", "line_number", "feed", "verdict", "bad_field"
    )
