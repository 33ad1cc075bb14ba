"""Weekly feature table loads: full refreshes, incremental appends and late-data restatements."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from dealtrail.functions.joins import skew_join
from dealtrail.functions.times import timestamp_literal
from dealtrail.operators.weekly import Calendar
from dealtrail.plans import catalog
from dealtrail.plans.models import Models
from dealtrail.sources.tables import CommitMetadata, StoredTable

AUDIT_COLUMNS = ("inserted_at", "updated_at")

WEEKLY_MODELS: dict[str, Callable[[Models, Calendar], DataFrame]] = {
    catalog.PERSON_FEATURES.name: Models.person_features_on,
    catalog.ACCOUNT_SIGNALS.name: Models.account_signals_on,
}


def _with_audit_columns(df: DataFrame, run_time: datetime) -> DataFrame:
    return df.withColumns(dict.fromkeys(AUDIT_COLUMNS, timestamp_literal(run_time)))


def _get_pending_calendar(
    table: StoredTable, models: Models, run_date: date, since: date | None = None
) -> Calendar:
    """Return the weeks to compute, aligned with the table's existing partitions.

    Starts from ``since`` if given, otherwise after the last partition. An empty table gets all weeks.
    """
    partition_dates = [date.fromisoformat(value) for value in table.partitions()]
    if not partition_dates:
        return Calendar.from_first_touch(models.touches, run_date)
    return Calendar.through(
        partition_dates[0], run_date, since or partition_dates[-1] + timedelta(days=1)
    )


def append_feature_weeks(
    table: StoredTable,
    models: Models,
    run_time: datetime,
    full_refresh: bool = False,
    progress: CommitMetadata | None = None,
) -> None:
    """Append new weeks to a feature table in a single commit.

    Existing weeks are not updated for late-arriving data, because models were trained on them.
    A run with no new week therefore reads no data. ``full_refresh`` ignores the stored table and
    overwrites it.
    """
    build_features = WEEKLY_MODELS[table.spec.name]
    if full_refresh:
        calendar = Calendar.from_first_touch(models.touches, run_time.date())
        table.replace(
            _with_audit_columns(build_features(models, calendar), run_time), progress
        )
        return
    calendar = _get_pending_calendar(table, models, run_time.date())
    if calendar.is_empty:
        table.record(progress)
    else:
        table.replace_partitions(
            _with_audit_columns(build_features(models, calendar), run_time), progress
        )


def restate_features(
    table: StoredTable, models: Models, run_time: datetime, since: date
) -> None:
    """Recompute the weeks from ``since`` onward and upsert new or changed rows.

    Unchanged rows keep their audit timestamps, so consumers can use them for incremental reads.
    """
    table.require_declared_schema()
    calendar = _get_pending_calendar(table, models, run_time.date(), since)
    recomputed = WEEKLY_MODELS[table.spec.name](models, calendar)
    key_cols = table.spec.key
    values_expr = f"struct({', '.join(name for name in recomputed.columns if name not in key_cols)})"
    existing = table.read(since).selectExpr(*key_cols, f"{values_expr} AS stored")
    changed = skew_join(
        recomputed,
        existing,
        key_cols,
        "anti",
        f"stored <=> {values_expr}",
        nulls_match=True,
    )
    table.upsert(_with_audit_columns(changed, run_time))
