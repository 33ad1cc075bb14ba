"""Queries that build the unified tables and their intermediate results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dealtrail.operators import sessions, touches
from dealtrail.plans import catalog
from dealtrail.plans.models import Models
from dealtrail.queries.common import RUN_TIME, build_table


def stitch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build web sessions with duration, landing/exit pages, first campaign tags and conversion."""
    return Models.from_parquet(spark, data_dir).sessions


def gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize web events on inactivity gaps over 30 minutes, ignoring existing session IDs."""
    return sessions.gap_sessions(Models.from_parquet(spark, data_dir).events)


def web_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich page views and conversions with person, channel and campaign; keep anonymous ones."""
    models = Models.from_parquet(spark, data_dir)
    return touches.build_web_touches(models.events, models.identity, models.campaigns)


def crm_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign memberships as touches, resolving converted leads to their contacts."""
    return Models.from_parquet(spark, data_dir).crm_touches


def build_accounts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write and return the unified accounts table."""
    return build_table(spark, data_dir, catalog.ACCOUNTS, target, run_time)


def build_persons(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write and return the unified persons table, with one current version per person."""
    return build_table(spark, data_dir, catalog.PERSONS, target, run_time)


def build_opportunities(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write and return the unified opportunities table."""
    return build_table(spark, data_dir, catalog.OPPORTUNITIES, target, run_time)


def build_campaigns(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write and return CRM campaigns and the latest version of each search ad campaign."""
    return build_table(spark, data_dir, catalog.CAMPAIGNS, target, run_time)


def build_channels(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write and return the channel mapping for each source and medium in the web events."""
    return build_table(spark, data_dir, catalog.CHANNELS, target, run_time)


def build_stage_transitions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write and return each person's estimated stage transitions to New, MQL and Qualified."""
    return build_table(spark, data_dir, catalog.STAGE_TRANSITIONS, target, run_time)


def build_daily_ad_spend(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write and return search ad spend and performance per campaign and day."""
    return build_table(spark, data_dir, catalog.DAILY_AD_SPEND, target, run_time)


def build_touchpoints(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write and return each person's ordered, deduplicated timeline of web and CRM touches."""
    return build_table(spark, data_dir, catalog.TOUCHPOINTS, target, run_time)
