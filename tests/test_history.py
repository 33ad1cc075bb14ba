"""Tests for building and validating SCD Type 2 person history from change logs and snapshots."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import permutations
from random import Random

import pytest

from dealtrail.errors import BusinessRuleError
from dealtrail.functions.frames import create_literal_df
from dealtrail.operators.history import transitions_from_history
from dealtrail.plans.catalog import PERSON_HISTORY
from dealtrail.plans.models import Models
from dealtrail.plans.snapshots import read_validated_history, merge_snapshot
from dealtrail.quality.rules import OPEN_END_TIMESTAMP, broken_versions
from tests.rows import at, source, values

SPRING = at("2024-04-01")
SUMMER = at("2024-07-01")


def snapshot(spark, **statuses):
    rows = [(person, status, None, None) for person, status in statuses.items()]
    schema = "person_id string, person_status string, title string, account_id string"
    return create_literal_df(spark, rows, schema)


def test_creates_new_version_only_when_values_change(spark):
    status_log = [
        (1, "New"),
        (2, "New"),
        (3, "Working"),
        (3, "MQL"),
        (5, None),
        (6, "MQL"),
        (9, "New"),
    ]
    changes = [
        {"change_id": change_id, "person_id": "ann", "person_status": status}
        | {"system_modstamp": datetime(2024, 1, day)}
        for change_id, (day, status) in enumerate(status_log)
    ]
    history_df = Models(source(spark, crm_person_change=changes * 2)).person_history
    versions = values(history_df, "valid_from", "valid_to", "person_status")
    assert [
        (start.day, end and end.day, status) for start, end, status in versions
    ] == [
        (1, 3, "New"),
        (3, 5, "MQL"),
        (5, 6, None),
        (6, 9, "MQL"),
        (9, None, "New"),
    ]
    transitions_df = transitions_from_history(history_df)
    assert values(
        transitions_df, "days_in_previous_stage", "from_stage", "to_stage"
    ) == [
        (None, "None", "New"),
        (2, "New", "MQL"),
        (6, "MQL", "New"),
    ]


def test_snapshot_merge_closes_changed_versions_and_keeps_missing_persons_current(
    spark, warehouse
):
    merge_snapshot(warehouse, snapshot(spark, ann="New", bo=None, cy="New"), SPRING)
    for _ in range(2):
        merge_snapshot(warehouse, snapshot(spark, ann="MQL", bo=None, di=None), SUMMER)
    history_df = read_validated_history(warehouse)
    assert values(
        history_df, "person_id", "valid_from", "valid_to", "person_status"
    ) == [
        ("ann", SPRING, SUMMER, "New"),
        ("ann", SUMMER, None, "MQL"),
        ("bo", SPRING, None, None),
        ("cy", SPRING, None, "New"),
        ("di", SUMMER, None, None),
    ]
    with pytest.raises(ValueError, match="already holds"):
        merge_snapshot(warehouse, snapshot(spark, ann="New"), SPRING)


def test_snapshot_with_same_timestamp_overwrites_existing_version(spark, warehouse):
    merge_snapshot(warehouse, snapshot(spark, ann="New"), SPRING)
    merge_snapshot(warehouse, snapshot(spark, ann="MQL"), SPRING)
    table = warehouse.table(PERSON_HISTORY)
    assert values(table.read(), "valid_to", "person_status") == [(None, "MQL")]
    table.append(table.read())
    with pytest.raises(BusinessRuleError):
        read_validated_history(warehouse)


def test_version_violation_counts_match_brute_force(spark):
    choice = Random(3).choice
    timestamps = [SPRING + timedelta(minutes=40 * n) for n in range(12)]
    versions = [
        (
            f"key{size}/{trial}",
            choice(timestamps),
            choice([*timestamps, None]),
            choice([True, False, False]),
        )
        for size in (1, 2, 3, 4, 7, 8, 9, 64, 150)
        for trial in range(4)
        for _ in range(size)
    ]
    versions += [("copies", SPRING, SUMMER, False)] * 3
    versions += [("adjacent", SPRING, SUMMER, False), ("adjacent", SUMMER, None, True)]
    expected = Counter()
    for key in {version[0] for version in versions}:
        key_versions = [
            (start, end or OPEN_END_TIMESTAMP, is_current)
            for k, start, end, is_current in versions
            if k == key
        ]
        overlaps = (
            a[0] < b[1] and b[0] < a[1] for a, b in permutations(key_versions, 2)
        )
        expected[key, "overlapping_ranges"] = sum(overlaps)
        expected[key, "invalid_date_range"] = sum(
            end < start for start, end, _ in key_versions
        )
        expected[key, "wrong_current_count"] = int(
            sum(is_current for *_, is_current in key_versions) != 1
        )
    schema = "item string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
    violations = broken_versions(
        create_literal_df(spark, versions, schema), key="item"
    ).collect()
    assert {
        (key, violation_type): count for key, violation_type, count in violations
    } == +expected
