"""Detection of rare duplicates in a large integer column, without a hash table of all values."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of values a task buffers before flushing.
NUMBERS_HELD = 1_000_000


def find_duplicate_values(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """Return each duplicated value of the non-null bigint column ``value``, as column ``name``.

    Values are bucketed by their upper 32 bits and shuffled as arrays of their lower 32 bits, at
    four bytes each, so the upper bits should be uniformly distributed over a few thousand buckets.
    Each array contains a value at most twice, however frequent it is.
    """
    flush_threshold = NUMBERS_HELD

    def pack_buffer(buffer: list[np.ndarray]) -> pa.RecordBatch:
        distinct_values, counts = np.unique(np.concatenate(buffer), return_counts=True)
        values = np.repeat(distinct_values, np.minimum(counts, 2))
        upper_bits, offsets = np.unique(values >> 32, return_index=True)
        lower_bits = pa.ListArray.from_arrays(
            np.append(offsets, len(values)), values.astype(np.int32)
        )
        return pa.record_batch({"upper": upper_bits, "lowers": lower_bits})

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch.column(0).to_numpy())
            if sum(map(len, buffer)) >= flush_threshold:
                yield pack_buffer(buffer)
                buffer = []
        if buffer:
            yield pack_buffer(buffer)

    duplicates_expr = (
        "array_distinct(filter(lowers, (one, place) -> one = get(lowers, place + 1)))"
    )
    return (
        rows.select(value.alias(name))
        .mapInArrow(pack_partition, "upper bigint, lowers array<int>")
        .groupBy("upper")
        .agg(F.sort_array(F.flatten(F.collect_list("lowers"))).alias("lowers"))
        .selectExpr("upper", f"explode({duplicates_expr}) AS lower")
        .selectExpr(f"shiftleft(upper, 32) | (lower & {2**32 - 1}) AS {name}")
    )
