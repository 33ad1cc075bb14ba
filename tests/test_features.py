"""Tests for point-in-time correctness and append-only incremental loads of weekly features."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from dealtrail.errors import SchemaMismatchError
from dealtrail.operators.features import person_features
from dealtrail.operators.weekly import Calendar
from dealtrail.plans.catalog import ACCOUNT_SIGNALS, PERSON_FEATURES
from dealtrail.plans.feature_tables import (
    AUDIT_COLUMNS,
    append_feature_weeks,
    restate_features,
)
from dealtrail.plans.models import Models
from dealtrail.quality.rules import leaked_features
from tests.compare import assert_same_rows
from tests.rows import at, make_contact, source, values, visit

FIRST_RUN = at("2024-01-22 06:00")
SECOND_RUN = at("2024-01-29 06:00")


def build_models(spark, *timestamps, **options):
    events = [visit(ts) for ts in timestamps]
    return Models(
        source(spark, web_event=events, crm_contact=[make_contact()]), **options
    )


@pytest.fixture(scope="module")
def on_time(spark):
    return build_models(spark, "2024-01-01")


@pytest.fixture(scope="module")
def with_late_touch(spark):
    return build_models(spark, "2024-01-01", "2024-01-16")


@pytest.fixture(scope="module")
def awkward(spark, awkward_tables):
    return Models.from_parquet(spark, awkward_tables, run_date=date(2025, 1, 1))


def counts_by_day(table):
    rows = values(table.read(), "as_of_date", "touchpoint_count_all", "updated_at")
    return [
        (as_of_date.day, count, updated_at) for as_of_date, count, updated_at in rows
    ]


def test_calendar_counts_weeks_from_anchor_date():
    anchor = date(2024, 1, 1)
    next_day = date(2024, 1, 2)
    assert Calendar.through(anchor, date(2024, 1, 15)) == Calendar(anchor, 0, 2)
    assert Calendar.through(anchor, date(2024, 1, 14), since=next_day) == Calendar(
        anchor, 1, 1
    )
    assert Calendar.through(anchor, date(2023, 12, 31)).is_empty
    assert Calendar.through(anchor, date(2100, 1, 1)).last_week == 3965


@pytest.mark.parametrize("full_refresh", [False, True])
def test_latest_week_includes_all_persons_despite_outlier_timestamp(
    spark, warehouse, full_refresh
):
    events = [visit("1970-01-05"), visit("2024-01-02", "bo")]
    models = Models(
        source(
            spark, web_event=events, crm_contact=[make_contact(), make_contact("bo")]
        )
    )
    table = warehouse.table(PERSON_FEATURES)
    append_feature_weeks(table, models, at("1970-02-01"))
    append_feature_weeks(table, models, SECOND_RUN, full_refresh)
    assert values(table.read(since=SECOND_RUN.date()), "person_id") == ["ann", "bo"]


def test_run_without_new_week_skips_source_reads(on_time, warehouse):
    table = warehouse.table(PERSON_FEATURES)
    append_feature_weeks(table, on_time, FIRST_RUN)
    append_feature_weeks(
        table, Models(raw=pytest.fail), at("2024-01-28"), progress={"run": "later"}
    )
    assert table.read().count() == 3 and table.progress() == {"run": "later"}


def test_feature_window_includes_start_and_excludes_end(spark):
    timestamps = [
        "2024-01-01",
        "2024-01-05 23:59:59",
        "2024-01-06",
        "2024-01-29",
        "2024-02-05",
    ]
    features_df = build_models(
        spark, *timestamps, run_date=date(2024, 2, 5)
    ).person_features
    row = features_df.filter("as_of_date = '2024-02-05'").first()
    counts = (
        row.touchpoint_count_7d,
        row.touchpoint_count_30d,
        row.touchpoint_count_all,
    )
    assert counts == (1, 2, 4)
    assert (row.days_since_first_touch, row.days_since_last_touch) == (35, 7)
    assert row.avg_days_between_touchpoints == pytest.approx(28 / 3)
    assert features_df.agg(F.min("as_of_date")).first()[0] == date(2024, 1, 8)


def test_future_touches_do_not_leak_into_features(awkward):
    past_touches_df = awkward.touches.filter(
        "touchpoint_at < TIMESTAMP_NTZ '2024-10-04'"
    )
    cutoff_filter = "as_of_date <= '2024-10-04'"
    assert_same_rows(
        person_features(past_touches_df, awkward.persons, awkward.calendar).filter(
            cutoff_filter
        ),
        awkward.person_features.filter(cutoff_filter),
    )


@pytest.mark.parametrize(
    "spec", [PERSON_FEATURES, ACCOUNT_SIGNALS], ids=lambda spec: spec.name
)
def test_incremental_loads_match_full_build(awkward, warehouse, spec):
    table = warehouse.table(spec)
    append_feature_weeks(table, awkward, at("2024-10-02"))
    initial_files = set(table.read().inputFiles())
    append_feature_weeks(table, awkward, at("2025-01-01"))
    assert initial_files < set(table.read().inputFiles())
    assert_same_rows(table.read().drop(*AUDIT_COLUMNS), awkward.table(spec.name))


def test_existing_weeks_ignore_late_arriving_touches_until_full_refresh(
    on_time, with_late_touch, warehouse
):
    table = warehouse.table(PERSON_FEATURES)
    append_feature_weeks(table, on_time, FIRST_RUN)
    for _ in range(2):
        append_feature_weeks(table, with_late_touch, SECOND_RUN)
        assert counts_by_day(table) == [
            *[(day, 1, FIRST_RUN) for day in (8, 15, 22)],
            (29, 2, SECOND_RUN),
        ]
    stale_df = leaked_features(table.read(), with_late_touch.touches)
    assert values(stale_df, "as_of_date", "failed_column", "reported", "actual") == [
        (date(2024, 1, 22), "touchpoint_count_30d", 1, 2)
    ]
    append_feature_weeks(table, with_late_touch, SECOND_RUN, full_refresh=True)
    assert leaked_features(table.read(), with_late_touch.touches).isEmpty()


def test_restatement_updates_only_changed_rows(on_time, with_late_touch, warehouse):
    table = warehouse.table(PERSON_FEATURES)
    append_feature_weeks(table, on_time, FIRST_RUN)
    for run_time in (SECOND_RUN, at("2024-01-30")):
        restate_features(table, with_late_touch, run_time, since=date(2024, 1, 10))
        assert counts_by_day(table) == [
            (8, 1, FIRST_RUN),
            (15, 1, FIRST_RUN),
            (22, 2, SECOND_RUN),
            (29, 2, SECOND_RUN),
        ]


def test_existing_empty_table_is_fully_backfilled(spark, on_time, warehouse):
    table = warehouse.table(PERSON_FEATURES)
    append_feature_weeks(table, build_models(spark), FIRST_RUN)
    assert table.exists() and table.read().isEmpty()
    append_feature_weeks(table, on_time, SECOND_RUN)
    assert table.read().count() == 4


def test_incremental_runs_fail_on_schema_mismatch(on_time, warehouse):
    old_schema_table = warehouse.table(
        replace(PERSON_FEATURES, columns="person_id string, as_of_date date")
    )
    old_schema_table.replace(
        on_time.person_features.select("person_id", "as_of_date").limit(1)
    )
    table = warehouse.table(PERSON_FEATURES)
    with pytest.raises(SchemaMismatchError):
        append_feature_weeks(table, on_time, SECOND_RUN)
    with pytest.raises(SchemaMismatchError):
        restate_features(table, on_time, SECOND_RUN, since=date(2024, 1, 1))
    assert old_schema_table.read().count() == 1
