"""Running aggregates and as-of joins that avoid sorting a hot key in a single task.

A window partitioned by person or account sends all rows of a hot key to one task. This module
splits hot keys into slices of roughly equal size, using range boundaries sampled from the full sort
key. The window runs within each slice, and one summary row per slice supplies the aggregate of the
preceding slices. Every other key is a single slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealtrail.functions.frames import union_by_name
from dealtrail.sources.scratch import materialize

# Hot key threshold: keys with at most this many rows are never sliced.
FEW_ROWS = 25_000
SLICES_PER_PARTITION = 8
# Target rows per task when repartitioning by key, small enough to sort in memory.
ROWS_PER_TASK = 400_000


class RunningAggregate(NamedTuple):
    """An aggregate over ``value``, with a function that merges two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> RunningAggregate:
    """Define a running sum over the preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum over the preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.max, F.greatest)


def least(value: Column | str) -> RunningAggregate:
    """Define a running minimum over the preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.min, F.least)


def transform_by_key(
    rows: DataFrame,
    key: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    hot_key_transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Repartition by key and apply ``transform``, which must process each key independently.

    Groupings and windows that include the key need no further shuffle, and the partition count
    grows with the input to limit task size. Hot keys are not repartitioned: their rows go directly
    to ``hot_key_transform`` if given, or to a second call of ``transform``.
    ``rows`` is scanned several times, so it should be cheap to read.
    """
    row_count = rows.count()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        2, min(parallelism, row_count // FEW_ROWS), ceil(row_count / ROWS_PER_TASK)
    )
    hot_keys_df, _ = (
        _find_hot_keys(rows, key, num_partitions) if row_count > FEW_ROWS else (None, 0)
    )
    if hot_keys_df is None:
        return transform(rows.repartition(num_partitions, *key))
    keyed_df = rows.withColumn("_key", F.struct(*key))
    unskewed_df, skewed_df = (
        keyed_df.join(hot_keys_df, "_key", how).drop("_key") for how in ("anti", "semi")
    )
    return union_by_name(
        [
            transform(unskewed_df.repartition(num_partitions, *key)),
            (hot_key_transform or transform)(skewed_df),
        ]
    )


def with_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    backwards: bool = False,
    is_stored: bool = False,
    is_gathered: bool = False,
) -> DataFrame:
    """Add one column per aggregate, computed over the strictly preceding rows of the same key.

    With ``backwards``, the strictly following rows are used instead. Null is an ordinary key value.
    Slicing scans the input several times, so it is materialized first unless ``is_stored`` is set.
    ``is_gathered`` skips hot key detection for rows already repartitioned by ``transform_by_key``.
    """
    direction = F.desc if backwards else F.asc
    frame_bounds = (Window.unboundedPreceding, -1)
    row_window = Window.orderBy(*map(direction, order)).rowsBetween(*frame_bounds)

    def aggregate_over_window(agg: RunningAggregate, *slice_cols: str) -> Column:
        return agg.aggregate(agg.value).over(row_window.partitionBy(*key, *slice_cols))

    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys_df, hot_row_count = (
        (None, 0) if is_gathered else _find_hot_keys(rows, key, num_partitions)
    )
    if not hot_row_count:
        unsliced_cols = {
            name: agg.combine(F.lit(None), aggregate_over_window(agg))
            for name, agg in aggregates.items()
        }
        return rows.withColumns(unsliced_cols)

    keyed_df = (rows if is_stored else materialize(rows, "ordered")).withColumn(
        "_key", F.struct(*key)
    )
    sample_fraction = min(1.0, SLICES_PER_PARTITION * num_partitions / hot_row_count)
    boundaries_df = keyed_df.join(hot_keys_df, "_key", "left_semi").sample(
        sample_fraction, seed=0
    )
    sliced_df = _with_slice_index(keyed_df, boundaries_df, F.struct("_key", *order))
    slice_window = (
        Window.partitionBy("_key")
        .orderBy(direction("_slice"))
        .rowsBetween(*frame_bounds)
    )
    prefix_aggs = {f"_carry_{name}": agg for name, agg in aggregates.items()}
    prefix_df = (
        sliced_df.join(hot_keys_df, "_key", "left_semi")
        .groupBy("_key", "_slice")
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in prefix_aggs.items())
        )
        .withColumns(
            {
                name: agg.aggregate(name).over(slice_window)
                for name, agg in prefix_aggs.items()
            }
        )
    )
    combined_cols = {
        name: agg.combine(F.col(f"_carry_{name}"), aggregate_over_window(agg, "_slice"))
        for name, agg in aggregates.items()
    }
    # Safe to broadcast: one row per boundary and hot key, so size scales with the partition count.
    joined_df = sliced_df.join(F.broadcast(prefix_df), ["_key", "_slice"], "left")
    return joined_df.withColumns(combined_cols).drop("_key", "_slice", *prefix_aggs)


def _find_hot_keys(
    rows: DataFrame, key: Sequence[str], num_partitions: int
) -> tuple[DataFrame | None, int]:
    """Return the hot keys, as struct column ``_key``, and their total row count.

    Only the top ``num_partitions`` keys qualify, as any other is smaller than an average partition.
    """
    counts_df = rows.groupBy(*key).count().filter(F.col("count") > FEW_ROWS)
    sorted_df = counts_df.select(F.struct(*key).alias("_key"), "count").orderBy(
        F.desc("count")
    )
    top_keys = sorted_df.limit(num_partitions).toArrow()
    if not top_keys.num_rows:
        return None, 0
    hot_keys_df = rows.sparkSession.createDataFrame(top_keys, sorted_df.schema)
    return F.broadcast(hot_keys_df), sum(top_keys["count"].to_pylist())


def _with_slice_index(
    rows: DataFrame, boundaries_df: DataFrame, sort_key: Column
) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or before each row, found by binary search."""
    # Materialize so that all consumers and retried tasks see the same sample.
    boundary_array_df = materialize(
        boundaries_df.agg(F.sort_array(F.collect_list(sort_key)).alias("places")),
        "cuts",
    )
    (num_boundaries,) = boundary_array_df.select(F.size("places")).first()
    rows = rows.withColumn("_slice", F.lit(0))
    for bit in reversed(range(num_boundaries.bit_length())):
        candidate = F.col("_slice") + (1 << bit)
        can_advance = F.get(boundary_array_df.scalar(), candidate - 1) <= sort_key
        rows = rows.withColumn(
            "_slice", F.when(can_advance, candidate).otherwise(F.col("_slice"))
        )
    return rows


def asof_join_backward(
    rows: DataFrame,
    events_df: DataFrame,
    key: str,
    row_time_col: str,
    event_time_col: str,
    name: str,
) -> DataFrame:
    """As-of join each row to its key's latest event at or before it, as struct ``name``."""
    return _asof_join(
        rows, events_df, key, row_time_col, event_time_col, name, running_max("_event")
    )


def asof_join_forward(
    rows: DataFrame,
    events_df: DataFrame,
    key: str,
    row_time_col: str,
    event_time_col: str,
    name: str,
) -> DataFrame:
    """As-of join each row to its key's earliest event strictly after it, as struct ``name``.

    Timestamp ties are broken by the remaining event columns, in ascending order.
    """
    agg = least("_event")
    return _asof_join(
        rows, events_df, key, row_time_col, event_time_col, name, agg, backwards=True
    )


def _asof_join(
    rows: DataFrame,
    events_df: DataFrame,
    key: str,
    row_time_col: str,
    event_time_col: str,
    name: str,
    agg: RunningAggregate,
    backwards: bool = False,
) -> DataFrame:
    """Union rows and events into one timeline per key, avoiding a many-to-many join."""
    payload_cols = [
        column for column in events_df.columns if column not in (key, event_time_col)
    ]
    tagged_events_df = events_df.filter(F.isnotnull(key)).select(
        key,
        F.col(event_time_col).alias("_time"),
        F.lit(False).alias("_is_row"),
        F.struct(event_time_col, *payload_cols).alias("_event"),
    )
    # Salting is safe: rows with equal timestamps can be in any order, and null keys never match.
    salt = F.xxhash64(*rows.columns)
    tagged_rows_df = rows.withColumns(
        {
            "_time": F.col(row_time_col),
            "_is_row": F.lit(True),
            "_tie": salt,
            "_apart": F.when(F.isnull(key), salt),
        }
    )
    timeline_df = union_by_name([tagged_rows_df, tagged_events_df])
    order = ["_time", "_is_row", "_tie"]
    matched_df = with_running_aggregates(
        timeline_df, [key, "_apart"], order, {name: agg}, backwards
    )
    return matched_df.filter("_is_row").select(*rows.columns, name)
