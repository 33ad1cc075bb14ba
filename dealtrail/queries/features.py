"""Queries that build point-in-time features and labels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from dealtrail.operators import activity, features
from dealtrail.plans import catalog
from dealtrail.plans.build import Build
from dealtrail.plans.feature_tables import (
    AUDIT_COLUMNS,
    append_feature_weeks,
    restate_features,
)
from dealtrail.plans.models import Models
from dealtrail.quality.rules import leaked_features
from dealtrail.queries.common import PREVIOUS_RUN, RUN_TIME, SETTLED_DATE
from dealtrail.sources.raw import source_as_of, parquet_source
from dealtrail.sources.tables import StoredTable, Warehouse


def _load_models(
    spark: SparkSession, data_dir: str, target: str | None, run_time: datetime
) -> Models:
    """Load the models, reusing the touchpoints table in ``target`` if this run already wrote it."""
    build = Build(parquet_source(spark, data_dir), Warehouse(spark, target), run_time)
    return build.models(filter(build.has_written, [catalog.TOUCHPOINTS.name]))


def person_features(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Fully refresh and return the weekly, strictly backward-looking lead-scoring features."""
    table = Warehouse(spark, target).table(catalog.PERSON_FEATURES)
    append_feature_weeks(
        table,
        _load_models(spark, data_dir, target, run_time),
        run_time,
        full_refresh=True,
    )
    return table.read().drop(*AUDIT_COLUMNS)


def account_signals(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Append missing weeks of engagement and open-deal features per account; return the table."""
    table = Warehouse(spark, target).table(catalog.ACCOUNT_SIGNALS)
    append_feature_weeks(
        table, _load_models(spark, data_dir, target, run_time), run_time
    )
    return table.read().drop(*AUDIT_COLUMNS)


def _replay_feature_runs(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    past_runs: Sequence[datetime],
) -> StoredTable:
    """Replay ``past_runs`` into the feature table, using only the data available at each run."""
    table = Warehouse(spark, target).table(catalog.PERSON_FEATURES)
    for run_time in past_runs:
        append_feature_weeks(
            table,
            Models(source_as_of(parquet_source(spark, data_dir), run_time)),
            run_time,
        )
    return table


def person_features_incremental(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
    past_runs: Sequence[datetime] = (PREVIOUS_RUN,),
) -> DataFrame:
    """Replay ``past_runs``, then append only new weeks; return the table with its audit columns."""
    table = _replay_feature_runs(spark, data_dir, target, past_runs)
    append_feature_weeks(
        table, _load_models(spark, data_dir, target, run_time), run_time
    )
    return table.read()


def restate_person_features(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
    past_runs: Sequence[datetime] = (PREVIOUS_RUN,),
    since: date = SETTLED_DATE,
) -> DataFrame:
    """Replay ``past_runs``, then restate the weeks from ``since`` onward; return the table."""
    table = _replay_feature_runs(spark, data_dir, target, past_runs)
    restate_features(
        table, _load_models(spark, data_dir, target, run_time), run_time, since
    )
    return table.read()


def check_feature_leakage(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
    past_runs: Sequence[datetime] = (PREVIOUS_RUN,),
) -> DataFrame:
    """Return incrementally built feature values that differ when recomputed from current data."""
    table = _replay_feature_runs(spark, data_dir, target, past_runs)
    models = _load_models(spark, data_dir, target, run_time)
    append_feature_weeks(table, models, run_time)
    return leaked_features(table.read(), models.touches)


def person_features_as_known(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build lead-scoring features using only statuses and cookie identities known on each date."""
    models = Models.from_parquet(spark, data_dir, run_date=run_time.date())
    return features.build_point_in_time_person_features(
        models.touches, models.merged_persons, models.person_states, models.calendar
    )


def conversion_labels(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Label each person and feature date with whether the person becomes an MQL within 30 days."""
    models = Models.from_parquet(spark, data_dir, run_date=run_time.date())
    dates = features.get_feature_dates(models.touches, models.persons, models.calendar)
    return features.with_conversion_labels(dates, models.transitions, models.run_date)


def activity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each person's web activity over the 30 days before each Monday."""
    models = Models.from_parquet(spark, data_dir)
    return activity.build_activity_windows(models.events, models.identity)
