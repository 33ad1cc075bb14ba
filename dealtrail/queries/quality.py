"""Data quality and monitoring queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dealtrail.operators.channels import with_channel
from dealtrail.operators.marts import FUNNEL_RATES
from dealtrail.plans.models import Models
from dealtrail.quality import declared, monitors
from dealtrail.quality.checks import build_quality_report
from dealtrail.quality.freshness import check_freshness
from dealtrail.quality.rules import MetricRule, build_rate_rule, evaluate_metric_bounds
from dealtrail.queries.common import CURRENT_PERIOD_START, RUN_TIME
from dealtrail.sources.raw import CORE_TABLES, parquet_source


def source_freshness(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Check the age of each source's latest record against its warning and error thresholds."""
    return check_freshness(parquet_source(spark, data_dir), run_time)


def staging_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the failures and status of each declared check on the sources."""
    models = Models.from_parquet(spark, data_dir)
    return build_quality_report(spark, declared.STAGING_CHECKS, models.table)


def unified_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the failures and status of each declared check on the eight unified tables."""
    models = Models.from_parquet(spark, data_dir)
    return build_quality_report(spark, declared.UNIFIED_CHECKS, models.checked_table)


def derived_quality_report(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report failures and status per check on intermediate models, attribution and features."""
    models = Models.from_parquet(spark, data_dir, run_date=run_time.date())
    return build_quality_report(spark, declared.DERIVED_CHECKS, models.table)


def duplicate_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the emails, cookies, channel IDs and sessions that violate a uniqueness constraint."""
    return declared.find_duplicate_keys(Models.from_parquet(spark, data_dir).table)


def orphan_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source foreign keys whose parent record is missing or deleted."""
    return declared.find_orphan_keys(Models.from_parquet(spark, data_dir).table)


def check_metric_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that ROI is non-null where spend is positive and mart rates are between 0 and 1."""
    models = Models.from_parquet(spark, data_dir)
    roi_rules = [
        MetricRule("roi", applies="total_spend_amount > 0", holds="roi IS NOT NULL"),
        build_rate_rule("click_through_rate"),
    ]
    funnel_rules = [build_rate_rule(rate) for rate in FUNNEL_RATES]
    return evaluate_metric_bounds(
        "campaign_roi", models.campaign_roi, roi_rules
    ).unionByName(
        evaluate_metric_bounds(
            "channel_conversion", models.channel_conversion, funnel_rules
        )
    )


def row_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily event, ad metric and touch row counts that are 30% off their seven-day mean."""
    return monitors.detect_row_count_anomalies(
        Models.from_parquet(spark, data_dir).daily_volumes
    )


def null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of every source column and flag rates above 5%."""
    models = Models.from_parquet(spark, data_dir)
    return monitors.compute_null_rates(
        {table: models.table(table) for table in CORE_TABLES}
    )


def category_drift(
    spark: SparkSession, data_dir: str, current_from: datetime = CURRENT_PERIOD_START
) -> DataFrame:
    """Compare lead status, medium and channel distributions in the current and prior periods.

    The result also identifies values that are new or no longer present.
    """
    models = Models.from_parquet(spark, data_dir)
    status_counts_df = monitors.count_rows_by_period(
        models.leads, "created_at", current_from, "lead_status"
    )
    utm_counts_df = with_channel(
        monitors.count_rows_by_period(
            models.events, "event_at", current_from, "utm_source", "utm_medium"
        )
    )
    counts_by_column = {
        "lead_status": status_counts_df,
        "utm_medium": utm_counts_df,
        "channel_name": utm_counts_df,
    }
    return monitors.detect_category_drift(counts_by_column)


def usage_spikes(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Flag recent daily compute credit usage per warehouse above twice the seven-day mean."""
    return monitors.detect_usage_spikes(
        parquet_source(spark, data_dir)("compute_usage"), run_time.date()
    )
