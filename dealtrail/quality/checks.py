"""Declarative data quality check types and a report builder that evaluates them in one batch."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealtrail.functions.frames import create_literal_df, union_by_name
from dealtrail.functions.joins import skew_join
from dealtrail.functions.repeats import find_duplicate_values
from dealtrail.sources.scratch import materialize

PASS, WARN, ERROR = "pass", "warn", "error"
REPORT_SCHEMA = "table_name string, check_type string, column_name string, failures bigint, status string"
# A digest packs the check ID into its high bits, followed by this many bits of the value's hash.
HASH_BITS = 44
# Maximum duplicate digests to broadcast per check. Above this, all of its values are counted.
FEW_REPEATS = 500_000

TableResolver = Callable[[str], DataFrame]
"""Resolves a table name to its DataFrame."""


class CheckInput(NamedTuple):
    """Input to a check: the ``values`` columns of the rows in ``table`` matching ``condition``."""

    table: str
    condition: Column
    values: Sequence[str] = ()
    of_parent: bool = False


@dataclass(frozen=True)
class Check(ABC):
    """An assertion about a table. A failing check reports its ``severity`` as its status."""

    table: str
    column: str
    severity: str = field(default=ERROR, kw_only=True)

    check_type: ClassVar[str]

    @property
    def tables(self) -> tuple[str, ...]:
        """Names of all tables that the check reads."""
        return (self.table,)

    @abstractmethod
    def violations(self, tables: TableResolver) -> DataFrame:
        """Return one row per failure."""


@dataclass(frozen=True)
class ColumnCheck(Check):
    """A check that can be evaluated from value counts."""

    # SQL expression for a value's failure count, in terms of ``own_rows`` and ``parent_rows``.
    failures_per_value: ClassVar[str]

    @abstractmethod
    def evidence(self) -> list[CheckInput]:
        """Return the inputs to count, with the checked table's input first."""

    def _suspects(self, tables: TableResolver) -> DataFrame:
        return tables(self.table).filter(self.evidence()[0].condition)

    def _value_counts(self, tables: TableResolver) -> DataFrame:
        columns = self.evidence()[0].values
        return (
            self._suspects(tables)
            .groupBy(*columns)
            .agg(F.count("*").alias("row_count"))
        )


@dataclass(frozen=True)
class NotNull(ColumnCheck):
    """Reports one failure per row in which the column is null."""

    check_type = "not_null"
    failures_per_value = "own_rows"

    def evidence(self) -> list[CheckInput]:
        return [CheckInput(self.table, F.isnull(self.column))]

    def violations(self, tables: TableResolver) -> DataFrame:
        return self._suspects(tables)


@dataclass(frozen=True)
class Unique(ColumnCheck):
    """Reports one failure per duplicated non-null value.

    Set ``screened`` for large tables with few duplicates. A prefilter scan then finds duplicate
    digests, and only values matching those digests are counted. The result is the same.
    """

    screened: bool = field(default=False, kw_only=True)

    check_type = "unique"
    failures_per_value = "if(own_rows > 1, 1, 0)"

    def evidence(self) -> list[CheckInput]:
        return [CheckInput(self.table, F.isnotnull(self.column), [self.column])]

    def violations(self, tables: TableResolver) -> DataFrame:
        return self._value_counts(tables).filter("row_count > 1")


@dataclass(frozen=True)
class UniqueCombination(Unique):
    """Reports one failure per duplicated composite key, given as ``a+b``. Nulls compare equal."""

    check_type = "unique_combination"

    def evidence(self) -> list[CheckInput]:
        return [CheckInput(self.table, F.lit(True), self.column.split("+"))]


@dataclass(frozen=True)
class AcceptedValues(ColumnCheck):
    """Reports one failure per distinct non-null value that is not in ``accepted``."""

    accepted: tuple[str, ...]

    check_type = "accepted_values"
    failures_per_value = "1"

    def evidence(self) -> list[CheckInput]:
        return [
            CheckInput(
                self.table, ~F.col(self.column).isin(*self.accepted), [self.column]
            )
        ]

    def violations(self, tables: TableResolver) -> DataFrame:
        return self._value_counts(tables)


@dataclass(frozen=True)
class Relationship(ColumnCheck):
    """Reports one failure per row whose non-null foreign key is missing from the parent table."""

    parent: str
    parent_column: str

    check_type = "relationships"
    failures_per_value = "if(parent_rows = 0, own_rows, 0)"

    @property
    def tables(self) -> tuple[str, ...]:
        return (self.table, self.parent)

    def evidence(self) -> list[CheckInput]:
        return [
            CheckInput(self.table, F.isnotnull(self.column), [self.column]),
            CheckInput(
                self.parent, F.isnotnull(self.parent_column), [self.parent_column], True
            ),
        ]

    def violations(self, tables: TableResolver) -> DataFrame:
        return self._without_parent(self._suspects(tables), tables)

    def missing_values(self, tables: TableResolver) -> DataFrame:
        """Return each orphaned foreign key value with its ``row_count``."""
        return self._without_parent(self._value_counts(tables), tables)

    def _without_parent(self, rows: DataFrame, tables: TableResolver) -> DataFrame:
        parent_keys = tables(self.parent).select(
            F.col(self.parent_column).alias(self.column)
        )
        return skew_join(rows, parent_keys.distinct(), self.column, "left_anti")


@dataclass(frozen=True)
class Rule(Check):
    """Calls ``find`` on ``table`` and ``also_reads``, and reports one failure per returned row."""

    find: Callable[..., DataFrame]
    also_reads: tuple[str, ...] = ()

    check_type = "rule"

    @property
    def tables(self) -> tuple[str, ...]:
        return (self.table, *self.also_reads)

    def violations(self, tables: TableResolver) -> DataFrame:
        return self.find(*map(tables, self.tables))


def _scan_check_inputs(
    checks: dict[int, ColumnCheck], tables: TableResolver
) -> DataFrame:
    """Extract the input values for all checks, scanning each table once."""
    exprs_by_table = defaultdict(list)
    for check_id, check in checks.items():
        for table, condition, columns, is_parent in check.evidence():
            casts = ", ".join(f"CAST({column} AS string)" for column in columns) or "''"
            struct_sql = f"struct({check_id} AS number, array({casts}) AS value, {is_parent} AS of_parent)"
            exprs_by_table[table].append(F.when(condition, F.expr(struct_sql)))
    inputs = union_by_name(
        tables(table).select(F.inline(F.array(*exprs)))
        for table, exprs in exprs_by_table.items()
    )
    return inputs.filter("number IS NOT NULL")


def _prefilter_check_inputs(
    checks: dict[int, ColumnCheck], tables: TableResolver
) -> DataFrame:
    """Return the check inputs, dropping values with a unique digest for ``screened`` checks."""
    inputs = _scan_check_inputs(checks, tables)
    screened_checks = {
        i: check
        for i, check in checks.items()
        if isinstance(check, Unique) and check.screened
    }
    if not screened_checks:
        return inputs
    value_hash = F.shiftrightunsigned(F.xxhash64("value"), 64 - HASH_BITS)
    digest = F.shiftleft(F.col("number").cast("bigint"), HASH_BITS) + value_hash
    duplicates = find_duplicate_values(
        _scan_check_inputs(screened_checks, tables), digest, "repeat"
    )
    duplicates = materialize(duplicates, "repeats")
    duplicate_counts = dict(
        duplicates.groupBy(F.shiftright("repeat", HASH_BITS)).count().collect()
    )
    can_prefilter = F.col("number").isin(
        [i for i in screened_checks if duplicate_counts.get(i, 0) <= FEW_REPEATS]
    )
    lookup = duplicates.withColumn("number", F.shiftright("repeat", HASH_BITS)).filter(
        can_prefilter
    )
    joined = inputs.join(
        F.broadcast(lookup.select("repeat")), digest == F.col("repeat"), "left"
    )
    return joined.filter(~can_prefilter | F.isnotnull("repeat"))


def _count_column_failures(
    checks: dict[int, ColumnCheck], tables: TableResolver
) -> DataFrame:
    """Count failures per check and value, using a single shuffle for all checks."""
    value_counts = (
        _prefilter_check_inputs(checks, tables)
        .groupBy("number", "value")
        .agg(
            F.expr("count_if(NOT of_parent) AS own_rows"),
            F.expr("count_if(of_parent) AS parent_rows"),
        )
    )
    ids_by_expr = defaultdict(list)
    for check_id, check in checks.items():
        ids_by_expr[check.failures_per_value].append(str(check_id))
    cases = (
        f"WHEN number IN ({', '.join(ids)}) THEN {expr}"
        for expr, ids in ids_by_expr.items()
    )
    return value_counts.selectExpr("number", f"CASE {' '.join(cases)} END AS failures")


def build_quality_report(
    spark: SparkSession, checks: Sequence[Check], tables: TableResolver
) -> DataFrame:
    """Return the failure count and status of every check, without stopping at a failed check."""
    checks_by_id = dict(enumerate(checks))
    column_checks = {
        i: check for i, check in checks_by_id.items() if isinstance(check, ColumnCheck)
    }
    failure_dfs = [
        create_literal_df(
            spark, ((i, 0) for i in checks_by_id), "number int, failures bigint"
        )
    ]
    if column_checks:
        failure_dfs.append(_count_column_failures(column_checks, tables))
    for check_id in checks_by_id.keys() - column_checks.keys():
        violations = checks_by_id[check_id].violations(tables)
        failure_dfs.append(
            violations.selectExpr(f"{check_id} AS number", "1 AS failures")
        )
    check_metadata = create_literal_df(
        spark,
        (
            (i, c.table, c.check_type, c.column, c.severity)
            for i, c in checks_by_id.items()
        ),
        "number int, table_name string, check_type string, column_name string, severity string",
    )
    totals = (
        union_by_name(failure_dfs)
        .groupBy("number")
        .agg(F.sum("failures").alias("failures"))
    )
    return totals.join(check_metadata, "number").selectExpr(
        "table_name",
        "check_type",
        "column_name",
        "failures",
        f"if(failures = 0, '{PASS}', severity) AS status",
    )
