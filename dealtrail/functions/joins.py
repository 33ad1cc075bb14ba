"""An equi-join that tolerates skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    where: str | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on shared key columns while staying eligible for Spark's skew join optimization.

    Spark broadcasts a side whose measured size is small enough. Otherwise, adaptive query
    execution (AQE) splits a skewed partition across tasks, but only if both sides come directly
    from a shuffle and no downstream operator relies on the join's partitioning. Grouping a side by
    the key just before the join, or a later grouping that includes the key, silently disables this
    and leaves the hot key in one task. Adding a hash of the key to the join condition gives the
    join a partitioning that no other operator shares, so both conditions always hold.

    ``where`` is an additional SQL join predicate over the columns of both sides. The result keeps
    only the key columns from ``left_df``.
    """
    left_keys = [on] if isinstance(on, str) else list(on)
    right_keys = [f"_other_{name}" for name in left_keys]
    equality_op = "<=>" if nulls_match else "="
    conditions = [
        f"{left} {equality_op} {right}" for left, right in zip(left_keys, right_keys)
    ]
    conditions.append(f"hash({', '.join(left_keys)}) = hash({', '.join(right_keys)})")
    if where:
        conditions.append(f"({where})")
    renamed_df = right_df.withColumnsRenamed(dict(zip(left_keys, right_keys)))
    return left_df.join(renamed_df, F.expr(" AND ".join(conditions)), how).drop(
        *right_keys
    )
