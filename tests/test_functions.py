"""Tests for the timestamp, key, aggregation, join and concurrency helpers."""

from datetime import timedelta
from hashlib import md5
from random import Random

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from dealtrail.functions import times
from dealtrail.functions.aggregates import keep_first, keep_last, safe_divide
from dealtrail.functions.concurrency import run_concurrently
from dealtrail.functions.frames import create_literal_df
from dealtrail.functions.joins import skew_join
from dealtrail.functions.running import (
    running_max,
    least,
    total,
    asof_join_backward,
    asof_join_forward,
    with_running_aggregates,
)
from dealtrail.functions.text import (
    campaign_slug,
    channel_id,
    normalize_email,
    surrogate_key,
)
from tests.compare import assert_same_rows
from tests.rows import at, values

SKIPPED_LOCAL_HOUR = at("2024-03-10 02:30:00.7")
REPEATED_LOCAL_HOUR = at("2024-11-03 01:30")


def evaluate(spark, *columns):
    return tuple(spark.sql("SELECT 1").select(*columns).first())


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(moment=st.datetimes(at("1900-01-01"), at("9999-12-31")))
@example(moment=SKIPPED_LOCAL_HOUR)
@example(moment=REPEATED_LOCAL_HOUR)
@example(moment=at("1969-12-31 23:59:59.000001"))
def test_time_arithmetic_ignores_session_time_zone(spark, moment):
    timestamp_col = times.timestamp_literal(moment)
    elapsed = moment - times.EPOCH
    assert evaluate(
        spark,
        times.format_timestamp(timestamp_col),
        times.epoch_seconds(timestamp_col),
        times.epoch_hours(timestamp_col),
        times.add_days(timestamp_col, -180),
        times.from_epoch_micros(F.lit(elapsed // timedelta(microseconds=1))),
    ) == (
        moment.isoformat(" ", "microseconds"),
        elapsed // timedelta(seconds=1),
        elapsed // timedelta(hours=1),
        moment - timedelta(days=180),
        moment,
    )


def test_days_between_counts_calendar_days(spark):
    start = times.timestamp_literal(at("2024-01-01 23:59"))
    end = times.timestamp_literal(at("2024-01-02 00:01"))
    forward_days = times.days_between(start, end)
    backward_days = times.days_between(end, start)
    assert evaluate(spark, forward_days, backward_days) == (1, -1)


def test_key_generation_and_text_normalization(spark):
    null_string = F.lit(None).cast("string")
    assert evaluate(
        spark,
        surrogate_key(F.lit("é"), null_string),
        normalize_email(F.lit("  Élo@Firm.example\t ")),
        campaign_slug(F.lit(" Été  Promo")),
        channel_id(null_string, F.lit("CPC ")),
    ) == (
        md5("é-__null__".encode()).hexdigest(),
        "élo@firm.example\t",
        "-été--promo",
        "none__cpc ",
    )


def test_safe_divide_returns_null_for_zero_divisor(spark):
    assert evaluate(
        spark, safe_divide(F.lit(1), F.lit(0)), safe_divide(F.lit(1), F.lit(4))
    ) == (None, 0.25)


def test_deduplication_sorts_nulls_last_and_preserves_whole_rows(spark):
    data = [(None, 2, "b"), (None, None, "c"), (None, 1, None)]
    df = create_literal_df(spark, data, "key int, rank int, note string")
    assert values(keep_first(df, ["key"], ["rank"]), "rank", "note") == [(1, None)]
    assert values(keep_last(df, ["key"], ["rank"]), "rank", "note") == [(None, "c")]


def test_skew_join_matches_null_keys_only_when_enabled(spark):
    df = create_literal_df(spark, [(1,), (None,)], "key int")
    notes_df = create_literal_df(
        spark, [(1, "one"), (None, "none")], "key int, note string"
    )
    assert values(skew_join(df, notes_df, "key"), "note") == [None, "one"]
    assert values(skew_join(df, notes_df, "key", nulls_match=True), "note") == [
        "none",
        "one",
    ]


@pytest.mark.parametrize(
    "few_rows", [0, 100, 1000], ids=["all hot", "one hot", "none hot"]
)
@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates_match_standard_window_functions(
    spark, monkeypatch, backwards, few_rows
):
    monkeypatch.setattr("dealtrail.functions.running.FEW_ROWS", few_rows)
    choice = Random(7).choice
    amounts = [None, None, *range(-3, 9)]
    timestamps = [at("2024-01-01") + timedelta(minutes=20 * step) for step in range(40)]
    keys = ["a", "a", "b", None]
    data = [
        (choice(keys), choice(timestamps), number, choice(amounts))
        for number in range(300)
    ]
    df = create_literal_df(
        spark, data, "key string, time timestamp_ntz, number int, amount int"
    )
    aggregates = {
        "sum": total("amount"),
        "max": running_max("amount"),
        "min": least("amount"),
    }
    order = map(F.desc if backwards else F.asc, ["time", "number"])
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_columns = {
        "sum": F.zeroifnull(F.sum("amount").over(preceding_window)),
        "max": F.max("amount").over(preceding_window),
        "min": F.min("amount").over(preceding_window),
    }
    actual_df = with_running_aggregates(
        df, ["key"], ["time", "number"], aggregates, backwards
    )
    assert_same_rows(actual_df, df.withColumns(expected_columns))


def test_asof_joins_handle_timestamp_ties_and_null_keys(spark):
    noon = at("2024-01-01 12:00")
    later = at("2024-06-01")
    left_rows = [("a", noon), ("b", noon), (None, noon)]
    left_df = create_literal_df(spark, left_rows, "key string, t timestamp_ntz")
    events_df = create_literal_df(
        spark,
        [
            ("a", noon, "same"),
            ("a", later, "second"),
            ("a", later, "first"),
            (None, noon, "stray"),
        ],
        "key string, time timestamp_ntz, note string",
    )
    backward_df = asof_join_backward(
        left_df, events_df, "key", "t", "time", "found"
    ).select("key", "found.note")
    forward_df = asof_join_forward(
        left_df, events_df, "key", "t", "time", "found"
    ).select("key", "found.note")
    assert values(backward_df, "key", "note") == [
        (None, None),
        ("a", "same"),
        ("b", None),
    ]
    assert values(forward_df, "key", "note") == [
        (None, None),
        ("a", "first"),
        ("b", None),
    ]


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []

    def job(number):
        results.append(1 // number)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, job, range(20))
    assert len(results) == 19
