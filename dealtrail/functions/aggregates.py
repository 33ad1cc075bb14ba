"""Aggregates shared by the operators.

Deduplication uses aggregation, so each task partially aggregates its rows before the shuffle and a
hot key contributes only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_key_struct(
    order_cols: Sequence[str], payload_cols: Sequence[str] = ()
) -> Column:
    """Build a struct that sorts by ``order_cols``, with nulls last.

    ``F.min`` of the struct selects the first row and ``F.max`` the last. ``payload_cols`` are
    appended and break any remaining ties, so the result does not depend on partitioning.
    """
    sort_fields = [f"{name} IS NULL AS {name}_is_null, {name}" for name in order_cols]
    return F.expr(f"struct({', '.join([*sort_fields, *payload_cols])})")


def keep_first(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_cols`` with nulls last."""
    return _deduplicate_by_key(F.min, df, key_cols, order_cols)


def keep_last(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by ``order_cols`` with nulls last."""
    return _deduplicate_by_key(F.max, df, key_cols, order_cols)


def _deduplicate_by_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    payload_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    deduped_df = df.groupBy(*key_cols).agg(
        agg_func(sort_key_struct(order_cols, payload_cols)).alias("kept")
    )
    return deduped_df.selectExpr(
        *(name if name in key_cols else f"kept.{name}" for name in df.columns)
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide without rounding, returning null when the divisor is 0."""
    dividend_col, divisor_col = (
        F.col(arg) if isinstance(arg, str) else arg for arg in (dividend, divisor)
    )
    return F.try_divide(dividend_col.cast("double"), divisor_col.cast("double"))
