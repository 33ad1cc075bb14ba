"""Queries over person version history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dealtrail.operators import history
from dealtrail.plans import catalog
from dealtrail.plans.build import LOADED_AT, overwrite_table
from dealtrail.plans.migrations import evolve_table
from dealtrail.plans.models import Models
from dealtrail.plans.snapshots import (
    read_validated_history,
    get_latest_snapshot_time,
    merge_snapshot,
)
from dealtrail.queries.common import QUARTERLY_RUNS, RUN_TIME
from dealtrail.sources.raw import parquet_source
from dealtrail.sources.tables import Warehouse


def snapshot_person_history(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_times: Sequence[datetime] = QUARTERLY_RUNS,
) -> DataFrame:
    """Merge one snapshot per run time into the person history table; validate and return it.

    If interrupted, a rerun resumes from the latest snapshot in ``target``.
    """
    warehouse = Warehouse(spark, target)
    change_log = parquet_source(spark, data_dir)("crm_person_change")
    for run_time in run_times:
        if run_time >= get_latest_snapshot_time(warehouse):
            merge_snapshot(
                warehouse, history.get_states_known_at(change_log, run_time), run_time
            )
    return read_validated_history(warehouse)


def backfill_person_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each person's full version history from the CRM change log."""
    return Models.from_parquet(spark, data_dir).person_history


def latest_person_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's latest status, title and account from the CRM change log."""
    return history.latest_edits(parquet_source(spark, data_dir)("crm_person_change"))


def transitions_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's recorded status changes, with the days spent in the previous stage."""
    return history.transitions_from_history(
        Models.from_parquet(spark, data_dir).person_states
    )


def touch_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the person's status, title and account as of each touch."""
    models = Models.from_parquet(spark, data_dir)
    return history.state_as_of(
        models.touches, models.person_history, models.merged_persons
    )


def evolve_person_table(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Publish version 2 of the persons table, with ``job_title`` and a null engagement score.

    Version 1 is built first if missing from ``target``, and is left unchanged for its consumers.
    """
    warehouse = Warehouse(spark, target)
    v1_table = warehouse.table(catalog.PERSONS)
    v2_table = warehouse.table(catalog.PERSONS_V2)
    if not v1_table.exists():
        overwrite_table(
            v1_table, Models.from_parquet(spark, data_dir).persons, run_time
        )
    evolve_table(v1_table, v2_table, renamed={"title": "job_title"})
    return v2_table.read().drop(LOADED_AT)
