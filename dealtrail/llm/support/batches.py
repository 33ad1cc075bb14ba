"""Helpers for running NumPy and Arrow code on executors in size-limited batches.

Each function takes the output schema as the DDL string ``columns``, and a ``compute`` callback
that returns one array or list per column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealtrail.sources.shipping import ship_package

# Intermediate arrays are about 30x the size of the input text, so Spark's default is too large.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def add_columns(
    rows: DataFrame,
    compute: Callable[..., Sequence],
    columns: str,
    *input_cols: Column | str,
) -> DataFrame:
    """Add columns computed from batches of ``input_cols``; no other columns are sent to Python."""
    schema = _prepare_session(rows.sparkSession, columns)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return _batch(compute(*arrays), schema).to_struct_array()

    # Expand the struct with inline(): selecting its fields can duplicate the UDF call in the plan.
    output_cols = F.inline(F.array(F.arrow_udf(process_batch, columns)(*input_cols)))
    return rows.drop(*schema.names).select("*", output_cols)


def map_batches(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Iterable[Sequence]],
    columns: str,
) -> DataFrame:
    """Apply ``compute`` to each record batch and return the batches it yields as a DataFrame."""
    schema = _prepare_session(rows.sparkSession, columns)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _batch(result, schema) for batch in batches for result in compute(batch)
        )

    return rows.mapInArrow(process_batches, columns)


def map_groups(
    rows: DataFrame,
    key: Sequence[str],
    compute: Callable[[pa.Table], Sequence],
    columns: str,
) -> DataFrame:
    """Apply ``compute`` to each group of rows. The caller must limit the size of each group."""
    schema = _prepare_session(rows.sparkSession, columns)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(_batch(compute(group), schema))

    return rows.groupBy(*key).applyInArrow(process_group, columns)


def map_cogroups(
    rows: DataFrame,
    other_rows: DataFrame,
    key: str,
    compute: Callable[[pa.Table, pa.Table], Sequence],
    columns: str,
) -> DataFrame:
    """Like ``map_groups``, but for two DataFrames cogrouped on ``key``."""
    schema = _prepare_session(rows.sparkSession, columns)

    def process_cogroup(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.table(_batch(compute(left, right), schema))

    return (
        rows.groupBy(key)
        .cogroup(other_rows.groupBy(key))
        .applyInArrow(process_cogroup, columns)
    )


def _prepare_session(spark: SparkSession, columns: str) -> pa.Schema:
    """Ship the package, set the batch size if it is unset, and return the Arrow output schema."""
    ship_package(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    return to_arrow_schema(StructType.fromDDL(columns))


def _batch(column_values: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(column_values, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
