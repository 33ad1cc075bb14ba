"""Test that quality checks detect injected errors and monitors do not alert at exact thresholds."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from dealtrail.functions.frames import create_literal_df
from dealtrail.quality import monitors
from dealtrail.quality.checks import (
    WARN,
    AcceptedValues,
    NotNull,
    Relationship,
    Rule,
    Unique,
    UniqueCombination,
    build_quality_report,
)
from dealtrail.quality.declared import CHECK_GROUPS
from dealtrail.quality.freshness import check_freshness
from dealtrail.quality.rules import (
    MetricRule,
    build_rate_rule,
    evaluate_metric_bounds,
    unbalanced_weights,
)
from tests.rows import at, raw_rows, source, values


def test_report_failure_counts_match_check_violations(spark):
    rows = [("a", "x"), ("a", "x"), ("a", "y"), ("", "z"), ("", "z"), ("b", "x")]
    tables = {
        "child": create_literal_df(
            spark, rows + [(None, None)] * 3, "id string, kind string"
        ),
        "parent": create_literal_df(spark, [("b",), ("b",), (None,)], "key string"),
    }
    expected = {
        NotNull("child", "id"): (3, "error"),
        NotNull("child", "kind", severity=WARN): (3, "warn"),
        Unique("child", "id"): (2, "error"),
        UniqueCombination("child", "id+kind"): (3, "error"),
        AcceptedValues("child", "kind", ("x",)): (2, "error"),
        AcceptedValues("parent", "key", ("b",)): (0, "pass"),
        Relationship("child", "id", "parent", "key"): (5, "error"),
        Rule("child", "kind", lambda df: df.filter("kind = 'y'")): (1, "error"),
    }
    report = build_quality_report(spark, list(expected), tables.get).collect()
    assert sorted(report) == sorted(
        (check.table, check.check_type, check.column, *result)
        for check, result in expected.items()
    )
    for check, (failure_count, _) in expected.items():
        assert check.violations(tables.get).count() == failure_count


def test_all_checks_are_declared_once():
    check_counts = {group: len(set(checks)) for group, checks in CHECK_GROUPS.items()}
    assert check_counts == {"staging": 24, "unified": 38, "derived": 23, "rules": 3}


def test_weight_sum_tolerance_is_inclusive(spark):
    weights = [
        ("low", "m", 0.5),
        ("low", "m", 0.49),
        ("high", "m", 1.01),
        ("off", "m", 0.989),
    ]
    schema = (
        "opportunity_id string, attribution_model string, attribution_weight double"
    )
    attribution_df = create_literal_df(spark, weights, schema)
    assert values(unbalanced_weights(attribution_df), "opportunity_id") == ["off"]
    assert unbalanced_weights(attribution_df, tolerance=0.001).count() == 3


def test_metric_bounds(spark):
    metrics_df = create_literal_df(
        spark,
        [(5, None, 1.0), (0, None, 1.5), (2, 3.0, None), (0, 9.0, 0.0)],
        "spend int, roi double, rate double",
    )
    rules = [MetricRule("roi", "spend > 0", "roi IS NOT NULL"), build_rate_rule("rate")]
    assert sorted(evaluate_metric_bounds("mart", metrics_df, rules).collect()) == [
        ("mart", "rate", 3, 1, 0.0, 1.5, "error"),
        ("mart", "roi", 2, 1, 3.0, 3.0, "error"),
    ]


def test_freshness_thresholds_are_inclusive_and_empty_source_is_an_error(spark):
    now = at("2024-03-10 14:30")
    epsilon = timedelta(microseconds=1)
    ages = {
        "crm_account": timedelta(hours=12),
        "crm_campaign": timedelta(hours=12) + epsilon,
        "crm_campaign_member": timedelta(hours=24),
        "crm_contact": timedelta(hours=24) + epsilon,
    }
    raw_source = source(
        spark, **{name: [{"system_modstamp": now - age}] for name, age in ages.items()}
    )
    assert values(check_freshness(raw_source, now), "table_name", "status", "is_stale")[
        :5
    ] == [
        ("crm_account", "pass", False),
        ("crm_campaign", "warn", False),
        ("crm_campaign_member", "warn", True),
        ("crm_contact", "error", True),
        ("crm_lead", "error", True),
    ]


def test_row_count_monitor_flags_missing_day_but_not_thirty_percent_deviation(spark):
    counts = [
        ("t", date(2024, 1, day), count) for day, count in [(1, 10), (2, 13), (4, 8)]
    ]
    schema = "table_name string, check_date date, row_count bigint"
    result_df = monitors.detect_row_count_anomalies(
        create_literal_df(spark, counts, schema)
    )
    assert values(result_df, "check_date", "row_count", "deviation", "is_anomaly") == [
        (date(2024, 1, 1), 10, None, False),
        (date(2024, 1, 2), 13, pytest.approx(0.3), False),
        (date(2024, 1, 3), 0, -1, True),
        (date(2024, 1, 4), 8, pytest.approx(1 / 23), False),
    ]


def test_null_rate_of_exactly_five_percent_is_not_flagged(spark):
    df = spark.range(100).selectExpr(
        "if(id < 5, NULL, 1) AS five", "if(id < 6, NULL, 1) AS six"
    )
    result_df = monitors.compute_null_rates({"t": df})
    assert values(result_df, "column_name", "is_flagged") == [
        ("five", False),
        ("six", True),
    ]


def test_usage_spike_must_exceed_twice_the_active_day_average(spark):
    usage_rows = [
        {"start_time": at(day), "warehouse_name": name, "credits_used": Decimal(usage)}
        for name, latest_usage in [("double", "2"), ("more", "2.000001")]
        for day, usage in [
            ("2024-11-24", "50"),
            ("2024-11-25", "1"),
            ("2024-12-02", latest_usage),
        ]
    ]
    result_df = monitors.detect_usage_spikes(
        raw_rows(spark, "compute_usage", usage_rows), date(2025, 1, 1)
    )
    assert values(result_df, "warehouse_name", "avg_7d", "is_spike") == [
        ("double", 1.0, False),
        ("more", 1.0, True),
    ]
