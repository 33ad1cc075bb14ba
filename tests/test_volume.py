"""Large jobs minimize shuffles, materialization and writes without changing their results."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from dealtrail.functions import repeats, running
from dealtrail.functions.frames import create_literal_df
from dealtrail.operators import lookback
from dealtrail.operators.features import build_person_features_with_historical_status
from dealtrail.operators.touches import build_web_touches
from dealtrail.plans import catalog
from dealtrail.plans.build import overwrite_table
from dealtrail.plans.feature_tables import append_feature_weeks, restate_features
from dealtrail.plans.models import Models
from dealtrail.plans.publishing import publish_tables
from dealtrail.quality import checks
from dealtrail.quality.rules import leaked_features
from dealtrail.streaming import web_events
from tests.rows import at, configured, make_contact, deal, source, values, visit
from tests.test_scale import get_physical_plan


@pytest.fixture
def raw(spark):
    """Build synthetic visits, each duplicated: nine by ann and two by bob, in separate accounts."""
    days = [("ann", day) for day in range(1, 10)] + [("bob", 2), ("bob", 9)]
    return source(
        spark,
        web_event=2
        * [visit(f"2024-01-0{day}", person, ga_session_id=day) for person, day in days],
        crm_contact=[make_contact("ann"), make_contact("bob", "shop")],
        crm_opportunity=[
            deal("big", "2024-02-01"),
            deal("small", "2024-01-05", account="shop"),
        ],
    )


def build_models(raw, **options) -> Models:
    return Models(raw, date(2024, 2, 12), **options)


def get_shuffle_origins(df, column: str) -> list[str]:
    """Return the origin of each planned hash shuffle with a key matching the `column` regex."""
    return re.findall(
        rf"Exchange hashpartitioning\(.*\b{column}#.*\), ([A-Z_]+)",
        get_physical_plan(df),
    )


def test_timeline_shuffles_once_and_is_written_without_rebalancing(
    raw, warehouse, monkeypatch
):
    timeline = build_models(raw).timeline
    table = warehouse.table(catalog.TOUCHPOINTS)
    assert get_shuffle_origins(timeline, "person_id") == ["REPARTITION_BY_NUM"]
    monkeypatch.setattr(
        type(timeline), "hint", lambda *_: pytest.fail("dealt out again")
    )
    overwrite_table(table, timeline, at("2024-02-12"))
    assert values(table.read(), "touchpoint_sequence") == sorted([1, 2, *range(1, 10)])


def test_skew_handling_does_not_change_timeline(raw, monkeypatch):
    expected = sorted(build_models(raw).timeline.collect())
    monkeypatch.setattr(running, "FEW_ROWS", 5)
    assert sorted(build_models(raw).timeline.collect()) == expected


def test_partitions_scale_with_row_count_and_skewed_null_key_stays_distributed(
    spark, monkeypatch
):
    monkeypatch.setattr(running, "ROWS_PER_TASK", 4000)
    input_df = spark.range(60_000, numPartitions=10).selectExpr(
        "if(id % 2 = 0, NULL, id DIV 8) AS key"
    )
    result_df = running.transform_by_key(
        input_df, ["key"], lambda df: df.select("key", F.spark_partition_id())
    )
    sizes = values(
        result_df.toDF("key", "task").groupBy(F.isnull("key"), "task").count(), "count"
    )
    assert sum(sizes) == 60_000 and max(sizes) <= 4000


def test_finds_duplicate_values_within_and_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(repeats, "NUMBERS_HELD", 2)
    duplicates = [-(2**63), -1, 0, 2**31, 2**63 - 1]
    numbers = [*duplicates, 7, 2**32 + 7, *[0] * 50, *duplicates]
    df = create_literal_df(spark, zip(numbers), "number bigint")
    assert (
        values(repeats.find_duplicate_values(df, F.col("number"), "found"), "found")
        == duplicates
    )


@pytest.mark.parametrize("limit", [{}, {"HASH_BITS": 2}, {"FEW_REPEATS": 1}])
def test_prefiltered_checks_are_exact_with_collisions_or_many_hashes(
    spark, monkeypatch, limit
):
    for name, value in limit.items():
        monkeypatch.setattr(checks, name, value)
    pairs = [
        ("x", None),
        (None, "x"),
        (None, None),
        (None, None),
        *[("y", "z")] * 3,
        ("u", "v"),
    ]
    df = create_literal_df(spark, pairs, "a string, b string")
    quality_checks = [
        checks.Unique("pairs", "a", screened=True),
        checks.UniqueCombination("pairs", "a+b", screened=True),
        checks.NotNull("pairs", "b"),
    ]
    report = checks.build_quality_report(spark, quality_checks, lambda name: df)
    assert values(report, "column_name", "failures") == [("a", 1), ("a+b", 2), ("b", 3)]


def test_prefilter_excludes_unique_values(spark):
    df = spark.range(1001).selectExpr("id % 1000 AS id")
    checks_by_index = {0: checks.Unique("ids", "id", screened=True)}
    assert checks._prefilter_check_inputs(checks_by_index, lambda name: df).count() == 2


def test_stored_and_published_tables_use_zstd_compression(raw, warehouse, tmp_path):
    overwrite_table(
        warehouse.table(catalog.OPPORTUNITIES),
        build_models(raw).deals,
        at("2024-02-12"),
    )
    assert publish_tables(warehouse, str(tmp_path / "open")) == [
        catalog.OPPORTUNITIES.name
    ]
    assert {file.suffixes[-2] for file in tmp_path.rglob("*.parquet")} == {".zstd"}


@pytest.mark.parametrize(
    "crowd", [None, (running, "FEW_ROWS", 5), (lookback, "FEW_DEALS", 1)]
)
def test_credit_for_each_deal_is_computed_in_one_partition(
    spark, raw, monkeypatch, crowd
):
    late_deal = source(spark, crm_opportunity=[deal("late", "2024-07-03")])(
        "crm_opportunity"
    )
    deals = raw("crm_opportunity").union(late_deal)
    models = build_models(
        lambda name: deals if name == "crm_opportunity" else raw(name)
    )
    assert models.touches.count() == 11
    if crowd:
        monkeypatch.setattr(*crowd)
    assert "REPARTITION_BY_NUM" in get_shuffle_origins(models.credit, "account_id")
    by_partition = models.credit.groupBy(
        "opportunity_id", "attribution_weight", F.spark_partition_id()
    )
    actual = values(
        by_partition.count(), "opportunity_id", "attribution_weight", "count"
    )
    assert actual == [("big", 1 / 9, 9), ("late", 1 / 5, 5), ("small", 1, 1)]


def test_leakage_check_does_not_shuffle_null_padding_columns(spark):
    touches = spark.range(2).selectExpr(
        "string(id DIV 2) AS person_id",
        "make_timestamp_ntz(2024, 1, 7 + id, 0, 0, 0) AS touchpoint_at",
        "'form_submit' AS touchpoint_type",
    )
    reported_features = touches.selectExpr(
        "person_id",
        "date(touchpoint_at) + 1 AS as_of_date",
        "2L AS touchpoint_count_30d",
        "1L AS form_submit_count_all",
        "false AS has_demo_request",
    )
    leaks = leaked_features(reported_features, touches)
    assert "null AS" not in get_physical_plan(leaks)
    assert values(leaks, "as_of_date", "failed_column", "reported", "actual") == [
        (date(2024, 1, 8), "touchpoint_count_30d", 2, 1),
        (date(2024, 1, 9), "form_submit_count_all", 1, 2),
    ]


@pytest.mark.parametrize("few_rows", [running.FEW_ROWS, 5])
def test_incoming_events_are_shuffled_once(
    spark, raw, warehouse, monkeypatch, few_rows
):
    table = warehouse.table(web_events.LIVE_EVENTS)
    shuffles = []

    def append_spy(df, progress):
        shuffles.append(get_shuffle_origins(df, "(?:user_pseudo_id|fingerprint)"))
        type(table).append(table, df, progress)

    monkeypatch.setattr(table, "append", append_spy)
    monkeypatch.setattr(running, "FEW_ROWS", few_rows)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for predicate in ("ga_session_id < 4", "true"):
            web_events._make_new_events_handler(table, predicate)(raw("web_event"), {})
    skew_shuffles = ["ENSURE_REQUIREMENTS"] if few_rows == 5 else []
    assert shuffles[-1] == ["REPARTITION_BY_NUM", *skew_shuffles]
    assert values(table.read(), "ga_session_id") == list("12234567899")


def test_person_features_reuse_touchpoint_partitioning(raw, monkeypatch):
    models = build_models(raw)
    assert get_shuffle_origins(models.person_features, "(?:week|measure)") == []
    expected = sorted(models.person_features.collect())
    monkeypatch.setattr(running, "FEW_ROWS", 5)
    assert len(expected) == 12
    assert sorted(models.person_features_on(models.calendar).collect()) == expected


def test_materialized_touchpoints_use_zstd_compression(raw):
    derived = build_models(raw)
    rebuilt = build_models(raw, stored={catalog.TOUCHPOINTS.name: derived.timeline})
    for df in (derived.timeline, derived.touches, rebuilt.account_touches):
        assert {file.split(".")[-2] for file in df.inputFiles()} == {"zstd"}


@pytest.mark.parametrize("few_rows", [running.FEW_ROWS, 5])
def test_status_history_is_copartitioned_with_touchpoints(
    spark, raw, monkeypatch, few_rows
):
    models = build_models(raw)
    changes = [("ann", "MQL", at("2024-01-10")), ("bob", "New", at("2024-02-10"))]
    schema = "person_id string, person_status string, valid_from timestamp_ntz"
    inputs = (
        models.touches,
        models.merged_persons,
        create_literal_df(spark, changes, schema),
    )
    monkeypatch.setattr(running, "FEW_ROWS", few_rows)
    features_df = build_person_features_with_historical_status(*inputs, models.calendar)
    assert bool(get_shuffle_origins(features_df, "week")) == (few_rows == 5)
    week_counts = features_df.groupBy("person_id", "person_status").count()
    expected = [
        ("ann", None, 1),
        ("ann", "MQL", 5),
        ("bob", None, 5),
        ("bob", "New", 1),
    ]
    assert values(week_counts, *week_counts.columns) == expected


def test_derived_columns_are_computed_after_identity_join(spark, small_tables):
    models = Models.from_parquet(spark, small_tables)
    plan = get_physical_plan(
        build_web_touches(models.events, models.identity, models.campaigns)
    )
    after_join, before_join = re.split(r"Join \[user_pseudo_id", plan)
    assert (
        "AS touchpoint_source" in after_join
        and "AS touchpoint_source" not in before_join
    )


def test_restatement_joins_only_key_columns_of_stored_rows(raw, warehouse, monkeypatch):
    models = build_models(raw)
    table = warehouse.table(catalog.PERSON_FEATURES)
    batches = []
    append_feature_weeks(table, models, at("2024-02-05"))
    monkeypatch.setattr(table, "upsert", batches.append)
    restate_features(table, models, at("2024-02-12"), date(2024, 1, 15))
    assert "_other_touchpoint_count_all" not in get_physical_plan(batches[0])
    assert values(batches[0], "as_of_date") == 2 * [date(2024, 2, 12)]


def test_sessions_are_sorted_only_after_repartitioning(raw, monkeypatch):
    models = build_models(raw)
    assert "Sort" not in get_physical_plan(models.sessions).partition("Exchange")[2]
    expected = sorted(models.session_view.collect())
    assert sorted(models.sessions.collect()) == expected
    monkeypatch.setattr(running, "FEW_ROWS", 1)
    assert sorted(build_models(raw).sessions.collect()) == expected
