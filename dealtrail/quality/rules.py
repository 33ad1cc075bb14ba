"""Business rule checks. Each check returns its violations, so an empty result is a pass."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealtrail.errors import BusinessRuleError
from dealtrail.functions.frames import union_by_name
from dealtrail.functions.joins import skew_join
from dealtrail.functions.running import total, with_running_aggregates
from dealtrail.functions.times import timestamp_literal
from dealtrail.quality.checks import ERROR, PASS
from dealtrail.sources.scratch import materialize

WEIGHT_TOLERANCE = 0.01
OPEN_END_TIMESTAMP = datetime(9999, 12, 31)


def require_no_violations(violations: DataFrame, rule: str) -> None:
    """Raise ``BusinessRuleError`` with an example row if there are any violations."""
    example = violations.first()
    if example is not None:
        raise BusinessRuleError(f"{rule}, but found {example.asDict()}")


def unbalanced_weights(
    credit: DataFrame, tolerance: float = WEIGHT_TOLERANCE
) -> DataFrame:
    """Return the (deal, model) pairs whose weights do not sum to 1 within ``tolerance``."""
    totals = credit.groupBy("opportunity_id", "attribution_model").agg(
        F.sum("attribution_weight").alias("total_weight"),
        F.count("*").alias("touch_count"),
    )
    # Round so that floating-point error doesn't flag a sum of exactly 0.99.
    return totals.filter(F.round(F.abs(F.round("total_weight", 6) - 1), 6) > tolerance)


def leaked_features(features: DataFrame, touches: DataFrame) -> DataFrame:
    """Return stored feature values that differ when recomputed from touches before ``as_of_date``.

    The recomputation shares no code with the feature job. It applies range windows to each person's
    daily totals, so window size depends on the number of days rather than the number of touches.
    """
    daily_totals = touches.groupBy(
        "person_id", F.expr("CAST(touchpoint_at AS date) AS day")
    ).agg(
        F.count("*").alias("touchpoint_count_30d"),
        F.expr("count_if(touchpoint_type = 'form_submit') AS form_submit_count_all"),
        F.expr(
            "least(count_if(touchpoint_type = 'demo_request'), 1) AS has_demo_request"
        ),
    )
    person_window = Window.partitionBy("person_id").orderBy("day")
    all_prior_days = person_window.rangeBetween(Window.unboundedPreceding, -1)
    feature_windows = {
        "touchpoint_count_30d": person_window.rangeBetween(-30, -1),
        "form_submit_count_all": all_prior_days,
        "has_demo_request": all_prior_days,
    }

    # Totals and features share a schema and are shuffled before the window adds its input columns.
    def align_schema(df: DataFrame, date_col: str, is_reported: bool) -> DataFrame:
        counts = (F.col(name).cast("bigint") for name in feature_windows)
        reported_flag = F.lit(is_reported).alias("is_reported")
        return df.select(
            "person_id", reported_flag, F.unix_date(date_col).alias("day"), *counts
        )

    def build_comparison(name: str) -> Column:
        agg_func = F.max if name == "has_demo_request" else F.sum
        recomputed = agg_func(F.when(~F.col("is_reported"), F.col(name))).over(
            feature_windows[name]
        )
        return F.struct(
            F.lit(name).alias("failed_column"),
            F.col(name).alias("reported"),
            F.zeroifnull(recomputed).alias("actual"),
        )

    as_of_date = F.date_from_unix_date("day").alias("as_of_date")
    return (
        union_by_name(
            [
                align_schema(daily_totals, "day", False),
                align_schema(features, "as_of_date", True),
            ]
        )
        .repartition("person_id")
        .withColumn("comparisons", F.array(*map(build_comparison, feature_windows)))
        .filter("is_reported AND day IS NOT NULL")
        .select("person_id", as_of_date, F.inline("comparisons"))
        .filter("NOT reported <=> actual")
    )


def broken_versions(history: DataFrame, key: str = "person_id") -> DataFrame:
    """Return a ``violation_count`` per key and ``violation_type`` for an SCD Type 2 table.

    ``overlapping_ranges`` counts ordered pairs of versions that each start before the other ends.
    ``invalid_date_range`` counts versions that end before they start. ``wrong_current_count`` is 1
    unless exactly one version is current.
    """
    ranges = history.groupBy(
        key,
        F.col("valid_from").alias("start"),
        F.coalesce("valid_to", timestamp_literal(OPEN_END_TIMESTAMP)).alias("stop"),
    ).agg(F.count("*").alias("copies"), F.count_if("is_current").alias("current"))
    ranges = materialize(ranges, "ranges")
    summary = ranges.groupBy(key).agg(
        F.count("*").alias("ranges"),
        F.expr("sum(if(start < stop, copies, 0)) AS lasting"),
        F.expr("sum(if(stop < start, copies, 0)) AS invalid_date_range"),
        F.expr("if(sum(current) = 1, 0L, 1L) AS wrong_current_count"),
    )
    range_counts = summary.filter("ranges > 1 OR lasting > 1").select(key, "ranges")
    overlaps = _count_overlaps(
        skew_join(ranges.dropna(subset="start"), range_counts, key, "inner"), key
    )
    violation_types = [
        "overlapping_ranges",
        "invalid_date_range",
        "wrong_current_count",
    ]
    return (
        summary.join(overlaps, key, "left")
        .withColumn("overlapping_ranges", F.col("meetings") - F.col("lasting"))
        .unpivot(key, violation_types, "violation_type", "violation_count")
        .filter("violation_count > 0")
    )


def _count_overlaps(ranges: DataFrame, key: str) -> DataFrame:
    """Count pairs (a, b) with ``a.start < b.stop`` and ``b.start < a.stop`` without a self-join.

    Every version with a positive duration overlaps itself. Each key's endpoints are ranked by time,
    and the ranks are split recursively into blocks, as in a merge sort. For any start that precedes
    a stop, exactly one block has the start in its lower half and the stop in its upper half. The
    first condition therefore holds within a block, and a running count checks the second. This
    takes O(n log n) rows in total.
    """
    endpoints = ranges.selectExpr(
        "*", "stack(2, 1, start, stop, 0, stop, start) AS (is_start, time, other_end)"
    )
    ranked = with_running_aggregates(
        endpoints, [key], ["time", "is_start"], {"rank": total(F.lit(1))}
    )
    blocks = (
        ranked.selectExpr("*", "explode(sequence(0, length(bin(ranges)))) AS level")
        .filter("getbit(rank, level) <> is_start")
        .selectExpr(
            key,
            "level",
            "shiftright(rank, level + 1) AS block",
            "is_start = 0 AS is_stop",
            "other_end",
            "copies",
        )
    )
    running_counts = with_running_aggregates(
        materialize(blocks, "range-blocks"),
        [key, "level", "block"],
        ["other_end", "is_stop"],
        {"begun": total(F.expr("if(is_stop, copies, 0)"))},
    )
    return running_counts.groupBy(key).agg(
        F.expr("sum(if(is_stop, 0, copies * begun)) AS meetings")
    )


class MetricRule(NamedTuple):
    """SQL predicates for a metric: ``applies`` selects the rows, and ``holds`` validates them."""

    metric: str
    applies: str
    holds: str


def build_rate_rule(metric: str) -> MetricRule:
    """Build a rule requiring a metric's non-null values to be between 0 and 1."""
    return MetricRule(metric, f"{metric} IS NOT NULL", f"{metric} BETWEEN 0 AND 1")


def evaluate_metric_bounds(
    mart: str, df: DataFrame, rules: Sequence[MetricRule]
) -> DataFrame:
    """Return each rule's checked row count, violation count, min, max and status in one scan."""
    result_exprs = (
        f"""struct('{metric}' AS metric,
                   count_if({row_filter}) AS checked_rows,
                   count_if(({row_filter}) AND NOT ({constraint})) AS violations,
                   CAST(min({metric}) FILTER (WHERE {row_filter}) AS double) AS min_value,
                   CAST(max({metric}) FILTER (WHERE {row_filter}) AS double) AS max_value)"""
        for metric, row_filter, constraint in rules
    )
    return (
        df.selectExpr(f"array({', '.join(result_exprs)}) AS outcomes")
        .select(F.lit(mart).alias("mart"), F.inline("outcomes"))
        .selectExpr("*", f"if(violations = 0, '{PASS}', '{ERROR}') AS status")
    )
