"""Table specifications: schema, key and physical layout."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dealtrail.errors import SchemaMismatchError


def require_schema(table_name: str, expected: StructType, actual: StructType) -> None:
    """Raise ``SchemaMismatchError`` if names or types differ, ignoring order and nullability."""
    expected_types, actual_types = (
        {field.name: field.dataType.simpleString() for field in schema}
        for schema in (expected, actual)
    )
    mismatches = {}
    for name in expected_types | actual_types:
        if name not in actual_types:
            mismatches[name] = "is missing"
        elif name not in expected_types:
            mismatches[name] = "is not expected"
        elif actual.names.count(name) > 1:
            mismatches[name] = "occurs more than once"
        elif actual_types[name] != expected_types[name]:
            mismatches[name] = f"is {actual_types[name]}, not {expected_types[name]}"
    if mismatches:
        raise SchemaMismatchError(table_name, mismatches)


class Partitioning(NamedTuple):
    """Hive-style ``name=value`` partitioning by a SQL ``expression`` over one ``column``."""

    column: str
    name: str
    expression: str


def partition_by_value(column: str) -> Partitioning:
    """Partition by the value of a date, boolean or integer column."""
    return Partitioning(column, column, column)


def partition_by_week(column: str) -> Partitioning:
    """Partition by a date or timestamp column truncated to the Monday of its week."""
    return Partitioning(column, "week", f"trunc(CAST({column} AS date), 'week')")


def partition_by_month(column: str) -> Partitioning:
    """Partition by a date or timestamp column truncated to the first day of its month."""
    return Partitioning(column, "month", f"trunc(CAST({column} AS date), 'month')")


def partition_by_bucket(column: str, num_buckets: int) -> Partitioning:
    """Partition into a fixed number of buckets by the hash of a column."""
    return Partitioning(column, "bucket", f"pmod(xxhash64({column}), {num_buckets})")


@dataclass(frozen=True)
class TableSpec:
    """A table's name, DDL schema, key and physical layout.

    ``key`` is the merge key for upserts. Rows are distributed across files by the first
    ``cluster_by`` column, with hot keys still spanning multiple files. Within each file, rows are
    sorted by all ``cluster_by`` columns and then by the key.

    ``arrives_dealt`` means the upstream job already produces well-sized partitions, so new rows are
    sorted and written without a shuffle. Upserts and compaction still repartition.

    With ``combine``, appended rows are partial results that the function merges on read, so writers
    never need to read existing rows. It must accept its own output as input.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    combine: Callable[[DataFrame], DataFrame] | None = None
    arrives_dealt: bool = False

    @cached_property
    def schema(self) -> StructType:
        """The schema parsed from the ``columns`` DDL."""
        return StructType.fromDDL(self.columns)

    @property
    def key_tells_partition(self) -> bool:
        """Whether a row's partition can be derived from its key, avoiding a lookup."""
        return self.partitioning is not None and self.partitioning.column in self.key
