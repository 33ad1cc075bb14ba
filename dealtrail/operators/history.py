"""SCD Type 2 person history and point-in-time lookups.

Each version is valid over ``[valid_from, valid_to)``. A person's versions are contiguous, and the
latest one is open-ended.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtrail.functions.aggregates import keep_first, keep_last
from dealtrail.functions.joins import skew_join
from dealtrail.functions.running import (
    running_max,
    least,
    asof_join_backward,
    with_running_aggregates,
)
from dealtrail.functions.times import days_between, timestamp_literal
from dealtrail.operators.persons import NO_STAGE, build_persons, person_key
from dealtrail.sources.scratch import materialize

# A change in any of these columns opens a new version.
TRACKED_COLUMNS = ("person_status", "title", "account_id")
EDIT_ORDER = ("system_modstamp", "change_id")


def latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit record for each person, regardless of arrival order."""
    states = edits.select("person_id", "change_id", *TRACKED_COLUMNS, "system_modstamp")
    return keep_last(states, ["person_id"], EDIT_ORDER)


def get_states_known_at(edits: DataFrame, run_time: datetime) -> DataFrame:
    """Return each person's latest state from the CRM edits synced by ``run_time``."""
    return latest_edits(edits.filter(F.col("synced_at") <= timestamp_literal(run_time)))


def get_persons_known_at(
    merged_persons: DataFrame, edits: DataFrame, run_time: datetime
) -> DataFrame:
    """Return persons created by ``run_time``, applying the latest edit synced by then, if any."""
    states = get_states_known_at(edits, run_time).select(
        "person_id", F.struct(*TRACKED_COLUMNS).alias("known")
    )
    existing_persons = merged_persons.filter(
        F.col("created_at") <= timestamp_literal(run_time)
    )
    state = F.coalesce("known", F.struct(*TRACKED_COLUMNS))
    as_of_columns = {name: state[name] for name in TRACKED_COLUMNS}
    return (
        existing_persons.join(states, "person_id", "left")
        .withColumns(as_of_columns)
        .drop("known")
    )


def recorded_states(edits: DataFrame) -> DataFrame:
    """Return one state per person and edit timestamp, including unchanged states."""
    deduplicated = keep_last(
        edits.drop("synced_at"), ["person_id", "system_modstamp"], ["change_id"]
    )
    return deduplicated.select(
        "person_id", *TRACKED_COLUMNS, F.col("system_modstamp").alias("valid_from")
    )


def _filter_changed_states(states: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep states where ``columns`` changed, with the previous values in the ``before`` struct."""
    state = F.struct(*columns)
    aggregates = {"previous": running_max(F.struct("valid_from", state.alias("state")))}
    with_previous = with_running_aggregates(
        states, ["person_id"], ["valid_from"], aggregates
    ).select(
        "person_id", "valid_from", *columns, F.col("previous.state").alias("before")
    )
    return materialize(
        with_previous.filter(~state.eqNullSafe(F.col("before"))), "changes"
    )


def _select_version_columns(df: DataFrame) -> DataFrame:
    is_current = F.isnull("valid_to").alias("is_current")
    return df.select(
        person_key(),
        "person_id",
        *TRACKED_COLUMNS,
        "valid_from",
        "valid_to",
        is_current,
    )


def backfill_history(states: DataFrame) -> DataFrame:
    """Rebuild each person's version history from the output of ``recorded_states``."""
    aggregates = {"valid_to": least("valid_from")}
    changes = _filter_changed_states(states, TRACKED_COLUMNS).drop("before")
    return _select_version_columns(
        with_running_aggregates(
            changes, ["person_id"], ["valid_from"], aggregates, backwards=True
        )
    )


def transitions_from_history(states: DataFrame) -> DataFrame:
    """Derive status transitions and days in the previous stage from versions or recorded states."""
    changes = _filter_changed_states(
        states.filter("person_status IS NOT NULL"), ["person_status"]
    )
    aggregates = {"entered_at": running_max("valid_from")}
    return with_running_aggregates(
        changes, ["person_id"], ["valid_from"], aggregates
    ).select(
        "person_id",
        F.coalesce("before.person_status", F.lit(NO_STAGE)).alias("from_stage"),
        F.col("person_status").alias("to_stage"),
        F.col("valid_from").alias("transitioned_at"),
        days_between("entered_at", "valid_from").alias("days_in_previous_stage"),
    )


def compute_snapshot_changes(
    history: DataFrame, snapshot: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the versions that a snapshot closes and opens. Persons missing from it are unchanged.

    A version opened exactly at ``run_time`` is updated in place to avoid an empty validity interval.
    """
    run_timestamp = timestamp_literal(run_time)
    state = F.struct(*TRACKED_COLUMNS)
    open_versions = history.filter("is_current").select(
        "person_id", state.alias("held"), F.col("valid_from").alias("held_since")
    )
    joined = snapshot.select("person_id", *TRACKED_COLUMNS).join(
        open_versions, "person_id", "left"
    )
    versions = F.stack(
        F.lit(2),
        F.col("held"),
        F.col("held_since"),
        run_timestamp,
        state,
        run_timestamp,
        F.lit(None),
    ).alias("state", "valid_from", "valid_to")
    return _select_version_columns(
        joined.filter(~state.eqNullSafe(F.col("held")))
        .select("person_id", versions)
        .filter("valid_to IS NULL OR valid_from < valid_to")
        .select("person_id", "state.*", "valid_from", "valid_to")
    )


def build_versioned_persons(
    history: DataFrame, merged_persons: DataFrame, previous_persons: DataFrame
) -> DataFrame:
    """Build the unified person table with one row per version in ``history``.

    For open versions, untracked columns such as email are refreshed from ``merged_persons``.
    Closed versions and deleted persons retain their values from ``previous_persons``.
    """
    current_persons = build_persons(merged_persons)
    untracked = F.struct(
        *(name for name in current_persons.columns if name not in history.columns)
    )
    return (
        history.join(
            current_persons.select("person_id", untracked.alias("now")),
            "person_id",
            "left",
        )
        .join(
            previous_persons.select("person_key", untracked.alias("kept")),
            "person_key",
            "left",
        )
        .withColumn(
            "details", F.expr("if(is_current, ifnull(now, kept), ifnull(kept, now))")
        )
        .select(*history.columns, "details.*")
        .select(*current_persons.columns)
    )


def backdate_current_versions(
    versions: DataFrame, merged_persons: DataFrame
) -> DataFrame:
    """Return each person's current version, backdated to their creation as in an unversioned table."""
    first_seen = versions.groupBy("person_id").agg(
        F.min("valid_from").alias("first_seen_at")
    )
    return (
        versions.filter("is_current")
        .join(first_seen, "person_id")
        .join(merged_persons.select("person_id", "created_at"), "person_id", "left")
        .withColumn("valid_from", F.coalesce("created_at", "first_seen_at"))
        .select(*versions.columns)
    )


def _with_first_version(persons: DataFrame, history: DataFrame) -> DataFrame:
    versions = history.selectExpr(
        "person_id", "valid_from AS recorded_since", "account_id AS first_account_id"
    )
    first_versions = keep_first(versions, ["person_id"], ["recorded_since"])
    return persons.join(first_versions, "person_id", "left")


def state_as_of(
    touches: DataFrame, history: DataFrame, merged_persons: DataFrame
) -> DataFrame:
    """Look up the person version that was valid at the time of each touch.

    Touches before a contact's first version fall back to the lead it was converted from.
    """
    person_lookup = _with_first_version(
        merged_persons.select("person_id", "original_lead_id"), history
    )
    keyed_touches = skew_join(touches, person_lookup, "person_id").selectExpr(
        "touchpoint_key",
        "person_id",
        "touchpoint_at",
        """if(recorded_since <= touchpoint_at, person_id, coalesce(original_lead_id, person_id))
           AS record_id""",
    )
    versions = history.select(
        F.col("person_id").alias("record_id"), "valid_from", *TRACKED_COLUMNS
    )
    joined = asof_join_backward(
        keyed_touches, versions, "record_id", "touchpoint_at", "valid_from", "version"
    )
    return joined.selectExpr(
        "touchpoint_key",
        "person_id",
        "touchpoint_at",
        "if(version IS NULL, NULL, record_id) AS version_person_id",
        "version.*",
    )


def with_point_in_time_account(
    touches: DataFrame, history: DataFrame, persons: DataFrame
) -> DataFrame:
    """Return the touches of current persons with each person's account as of the touch time.

    Touches that predate all versions use the first version's account, and persons without history
    use their current account. ``has_moved`` flags touches where the current account differs.
    """
    current_accounts = persons.filter("is_current").selectExpr(
        "person_id", "account_id AS account_today"
    )
    versions = history.select("person_id", "valid_from", "account_id")
    joined = asof_join_backward(
        touches, versions, "person_id", "touchpoint_at", "valid_from", "version"
    )
    as_of_account = F.expr("""CASE WHEN version IS NOT NULL THEN version.account_id
                WHEN recorded_since IS NOT NULL THEN first_account_id
                ELSE account_today END""")
    return (
        skew_join(
            joined, _with_first_version(current_accounts, history), "person_id", "inner"
        )
        .withColumn("account_id", as_of_account)
        .select(
            *touches.columns, F.expr("NOT account_id <=> account_today AS has_moved")
        )
    )
