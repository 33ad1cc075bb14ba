"""Queries that build the data marts and traffic reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dealtrail.operators import traffic
from dealtrail.plans import catalog
from dealtrail.plans.models import Models
from dealtrail.queries.common import RUN_TIME, build_table


def campaign_roi(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write and return each campaign's spend, traffic, attributed revenue and ROI."""
    return build_table(spark, data_dir, catalog.CAMPAIGN_ROI, target, run_time)


def channel_conversion(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write and return the funnel from lead to won deal per acquisition channel and month."""
    return build_table(spark, data_dir, catalog.CHANNEL_CONVERSION, target, run_time)


def deal_influence(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write and return each campaign's influence on each deal."""
    return build_table(spark, data_dir, catalog.DEAL_INFLUENCE, target, run_time)


def person_journey(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write and return every touch with its person, account, campaign, channel and next deal."""
    return build_table(spark, data_dir, catalog.PERSON_JOURNEY, target, run_time)


def channel_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions, visitors and conversions (anonymous included) by channel and campaign tag."""
    models = Models.from_parquet(spark, data_dir)
    return traffic.aggregate_channel_traffic(
        models.sessions, models.identity, models.channel_labels
    )


def approx_channel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per channel and month, with subtotals and a grand total."""
    return traffic.estimate_channel_reach(Models.from_parquet(spark, data_dir).events)
