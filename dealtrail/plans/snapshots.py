"""Maintain the SCD Type 2 person history table from periodic snapshots."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from dealtrail.errors import BadArgument
from dealtrail.operators.history import compute_snapshot_changes
from dealtrail.plans import catalog
from dealtrail.quality.rules import broken_versions, require_no_violations
from dealtrail.sources.scratch import scratch_scope
from dealtrail.sources.tables import Warehouse


def get_latest_snapshot_time(warehouse: Warehouse) -> datetime:
    """Return the time of the latest merged snapshot, or ``datetime.min`` if there is none."""
    latest = warehouse.table(catalog.PERSON_HISTORY).progress().get("snapshot")
    return datetime.fromisoformat(latest) if latest else datetime.min


def merge_snapshot(
    warehouse: Warehouse, snapshot: DataFrame, run_time: datetime
) -> None:
    """Upsert a version effective from ``run_time`` for every new or changed person.

    ``snapshot`` has one row per ``person_id`` with status, title and account, such as the merged
    persons or the output of ``get_states_known_at``. The latest run may be repeated, but an
    earlier ``run_time`` is rejected.
    """
    table = warehouse.table(catalog.PERSON_HISTORY)
    latest = get_latest_snapshot_time(warehouse)
    if run_time < latest:
        raise BadArgument(
            f"the history already holds a snapshot from {latest}, after {run_time}"
        )
    with scratch_scope(warehouse.spark):
        changes = compute_snapshot_changes(table.read(), snapshot, run_time)
        table.upsert(changes, {"snapshot": run_time.isoformat()})


def read_validated_history(warehouse: Warehouse) -> DataFrame:
    """Read the stored history and validate its effective date ranges and current flags."""
    history = warehouse.table(catalog.PERSON_HISTORY).read()
    with scratch_scope(warehouse.spark):
        require_no_violations(
            broken_versions(history),
            "versions must not overlap and one must be current",
        )
    return history
