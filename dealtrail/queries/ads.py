"""Queries across the search and social ad platforms."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealtrail.functions.times import timestamp_literal
from dealtrail.operators import campaigns, marts
from dealtrail.plans.models import Models
from dealtrail.plans.social_ads import merge_feed
from dealtrail.queries.common import CURRENT_PERIOD_START
from dealtrail.sources.raw import parquet_source
from dealtrail.sources.social_feeds import validate_lines
from dealtrail.sources.tables import Warehouse


def search_ad_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrounded search ad totals per campaign and day, across ad accounts."""
    return Models.from_parquet(spark, data_dir).ad_metrics


def _merge_backlog_then_current(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    target: str | None,
    current_from: datetime,
) -> DataFrame:
    """Upsert a feed in two batches: lines synced before ``current_from``, then those since."""
    warehouse = Warehouse(spark, target)
    lines = validate_lines(parquet_source(spark, data_dir)("social_ad_feed"))
    is_backlog = F.col("synced_at") < timestamp_literal(current_from)
    merge_feed(lines.filter(is_backlog), feed, warehouse)
    table = merge_feed(lines.filter(~is_backlog), feed, warehouse)
    return table.read().drop("file_name", "line_number")


def upsert_linkedin_daily(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    current_from: datetime = CURRENT_PERIOD_START,
) -> DataFrame:
    """Upsert and return LinkedIn metrics per campaign and day, keeping the latest restatement."""
    return _merge_backlog_then_current(
        spark, data_dir, "linkedin_daily", target, current_from
    )


def upsert_meta_ad_daily(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    current_from: datetime = CURRENT_PERIOD_START,
) -> DataFrame:
    """Upsert and return Meta metrics per ad and day, keeping the latest restatement."""
    return _merge_backlog_then_current(
        spark, data_dir, "meta_ad_daily", target, current_from
    )


def union_ad_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the metrics of all three ad platforms per campaign and day, with amounts in dollars."""
    return Models.from_parquet(spark, data_dir, social_ads=True).ad_metrics


def union_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each campaign from the CRM and all three ad platforms."""
    return Models.from_parquet(spark, data_dir, social_ads=True).campaigns


def link_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each campaign to the CRM campaign with the same link tag, keeping unmatched rows."""
    return campaigns.link_campaigns(union_campaigns(spark, data_dir))


def cross_platform_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spend on all three ad platforms with attributed revenue, per campaign link tag."""
    models = Models.from_parquet(spark, data_dir, social_ads=True)
    return marts.aggregate_roi_by_link_tag(models.campaign_roi)
