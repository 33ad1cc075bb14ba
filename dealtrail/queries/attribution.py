"""Queries that attribute deals to touches and channels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dealtrail.functions.concurrency import run_concurrently
from dealtrail.operators import attribution, credit_reports
from dealtrail.operators.history import with_point_in_time_account
from dealtrail.operators.lookback import LOOKBACK_DAYS
from dealtrail.plans import catalog
from dealtrail.plans.models import Models
from dealtrail.quality.rules import require_no_violations, unbalanced_weights
from dealtrail.queries.common import RUN_TIME, build_table


def attribute_linear(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Split each deal's amount equally over prior touches; validate, write and return the rows."""

    def check_weights(credit: DataFrame) -> None:
        require_no_violations(
            unbalanced_weights(credit), "each deal's weights must sum to 1"
        )

    return build_table(
        spark,
        data_dir,
        catalog.ATTRIBUTION,
        target,
        run_time,
        check_weights,
        lookback_days=lookback_days,
    )


def attribute_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each deal's full amount to the earliest touch in its lookback window."""
    models = Models.from_parquet(spark, data_dir)
    return attribution.attribute_first_touch(models.touches, models.windows)


def attribute_last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each deal's full amount to the latest touch in its lookback window."""
    models = Models.from_parquet(spark, data_dir)
    return attribution.attribute_last_touch(models.touches, models.windows)


def attribute_u_shaped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute 40% of each deal to its first touch, 40% to its last and 20% to those between."""
    models = Models.from_parquet(spark, data_dir)
    return attribution.attribute_u_shaped(models.touches, models.windows)


def attribute_time_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each deal to its touches using time-decay weights with a seven-day half-life."""
    models = Models.from_parquet(spark, data_dir)
    return attribution.attribute_time_decay(models.touches, models.windows)


def attribute_shapley(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each deal to its channels by Shapley value, then to each channel's touches."""
    models = Models.from_parquet(spark, data_dir)
    return attribution.attribute_shapley(models.touches, models.windows)


def attribute_by_every_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write and return attribution for all six models, so dashboards can switch between them."""
    return build_table(spark, data_dir, catalog.ATTRIBUTION_BY_MODEL, target, run_time)


def attribute_historical_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear attribution using each person's account as of the time of the touch."""
    models = Models.from_parquet(spark, data_dir)
    account_touches = with_point_in_time_account(
        models.touches, models.person_states, models.persons
    )
    return attribution.attribute_to_historical_accounts(account_touches, models.windows)


def channel_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attributed deal value per channel, split into won, open and lost deals."""
    models = Models.from_parquet(spark, data_dir)
    return credit_reports.channel_credit(models.named_touches, models.windows)


def deal_channel_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return linear attribution credit per deal and channel."""
    models = Models.from_parquet(spark, data_dir)
    return credit_reports.deal_channel_credit(models.named_touches, models.windows)


def compare_attribution_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare channel credit across the six rule-based attribution models."""
    models = Models.from_parquet(spark, data_dir)
    return credit_reports.compare_models(models.named_touches, models.windows)


def lookback_sensitivity(
    spark: SparkSession,
    data_dir: str,
    lookbacks: Sequence[int] = credit_reports.SENSITIVITY_LOOKBACK_DAYS,
) -> DataFrame:
    """Compare channel credit across lookback windows of different lengths."""
    models = Models.from_parquet(spark, data_dir)
    return credit_reports.lookback_sensitivity(
        models.named_touches, models.deals, lookbacks
    )


def attribution_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each CRM deal was attributed and, if not, why."""
    models = Models.from_parquet(spark, data_dir)
    return credit_reports.attribution_coverage(
        models.touches, models.windows, models.deals, models.persons
    )


def channel_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel sequences that lead to deals, with their win rates."""
    models = Models.from_parquet(spark, data_dir)
    journeys = credit_reports.deal_journeys(models.named_touches, models.windows)
    return credit_reports.channel_paths(journeys)


def approx_days_to_deal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of days from touch to deal per channel, to help choose a lookback."""
    models = Models.from_parquet(spark, data_dir)
    return credit_reports.days_to_deal_percentiles(models.named_touches, models.windows)


def reconcile_normalized_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare channel credit before and after normalizing UTM tags, flagging changes over 2%."""

    def compute_credit(clean_tags: bool) -> DataFrame:
        models = Models.from_parquet(spark, data_dir, clean_tags=clean_tags)
        return credit_reports.deal_channel_credit(models.named_touches, models.windows)

    return credit_reports.reconcile_channel_credit(
        *run_concurrently(spark, compute_credit, (False, True))
    )
