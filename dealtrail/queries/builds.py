"""Queries that run the build end to end."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dealtrail.functions.joins import skew_join
from dealtrail.plans import catalog
from dealtrail.plans.audit import summarize_tables
from dealtrail.plans.build import LOADED_AT, Build, run_daily_build
from dealtrail.plans.feature_tables import AUDIT_COLUMNS
from dealtrail.plans.options import Options
from dealtrail.plans.snapshots import get_latest_snapshot_time
from dealtrail.queries.common import RUN_TIME, SNAPSHOT_RUNS
from dealtrail.sources.raw import parquet_source
from dealtrail.sources.tables import Warehouse


def full_refresh_build(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Rebuild and validate the unified tables, attribution mart and features; summarize each."""
    raw = parquet_source(spark, data_dir)
    warehouse = Warehouse(spark, target)
    Build(raw, warehouse, run_time, full_refresh=True, strict=strict).run()
    return summarize_tables(warehouse)


def deduplicated_person_build(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build with email deduplication, normalized tags and point-in-time status; return features."""
    raw = parquet_source(spark, data_dir)
    warehouse = Warehouse(spark, target)
    options = Options(dedupe_persons=True, clean_tags=True, status_as_of=True)
    Build(raw, warehouse, run_time, full_refresh=True, options=options).run()
    return warehouse.table(catalog.PERSON_FEATURES).read().drop(*AUDIT_COLUMNS)


def versioned_person_daily_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_times: Sequence[datetime] = SNAPSHOT_RUNS,
) -> DataFrame:
    """Run the daily build with a person snapshot at each run time; return all person versions.

    ``credit_rows`` counts each person's attribution rows, all assigned to the current version.
    """
    raw = parquet_source(spark, data_dir)
    warehouse = Warehouse(spark, target)
    options = Options(person_versions=True, states_from_edits=True)
    for run_time in run_times:
        if run_time >= get_latest_snapshot_time(warehouse):
            run_daily_build(raw, warehouse, run_time, options=options)
    versions = warehouse.table(catalog.PERSONS).read().drop(LOADED_AT)
    credit_counts = (
        warehouse.table(catalog.ATTRIBUTION).read().groupBy("person_id").count()
    )
    versions_with_counts = skew_join(
        versions, credit_counts, "person_id", where="is_current"
    )
    return versions_with_counts.fillna(0, "count").withColumnRenamed(
        "count", "credit_rows"
    )
