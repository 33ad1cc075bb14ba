"""Test that table writes are atomic, enforce the schema and rewrite only affected partitions."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from dealtrail.errors import BusinessRuleError, SchemaMismatchError
from dealtrail.functions.frames import create_literal_df
from dealtrail.plans.migrations import evolve_table
from dealtrail.quality.rules import require_no_violations
from dealtrail.sources.files import Folder
from dealtrail.sources.scratch import materialize, scratch_scope, shared_folder
from dealtrail.sources.specs import (
    TableSpec,
    partition_by_bucket,
    partition_by_month,
    partition_by_value,
)
from dealtrail.sources.tables import Warehouse
from tests.rows import values

COLUMNS = "name string, day date, amount bigint"
UNPARTITIONED_SPEC = TableSpec("ledger", COLUMNS, key=("name",))
MONTHLY_PARTITIONED_SPEC = replace(
    UNPARTITIONED_SPEC, partitioning=partition_by_month("day")
)
JANUARY = date(2024, 1, 5)
FEBRUARY = date(2024, 2, 5)
MARCH = date(2024, 3, 5)


@pytest.fixture
def ledger(spark):
    return lambda *rows: create_literal_df(spark, rows, COLUMNS)


def local(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def test_unwritten_table_reads_as_empty(warehouse):
    table = warehouse.table(UNPARTITIONED_SPEC)
    assert not table.exists()
    assert table.read().columns == ["name", "day", "amount"] and table.read().isEmpty()


def test_replace_preserves_snapshot_isolation(spark, warehouse, ledger):
    warehouse.table(UNPARTITIONED_SPEC).replace(ledger(("a", JANUARY, 1)))
    snapshot_df = warehouse.table(UNPARTITIONED_SPEC).read()
    warehouse.table(UNPARTITIONED_SPEC).replace(
        ledger(("b", JANUARY, 2)).select("amount", "name", "day")
    )
    assert values(snapshot_df, "name") == ["a"]
    assert Warehouse(spark, warehouse.root).table(
        UNPARTITIONED_SPEC
    ).read().collect() == [("b", JANUARY, 2)]


@pytest.mark.parametrize("write", ["replace", "append", "replace_partitions", "upsert"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, ledger, write):
    table = warehouse.table(UNPARTITIONED_SPEC)
    table.replace(ledger(("a", JANUARY, 1)), {"batch": 0})
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "CAST(id AS string) AS name",
        "DATE '2024-01-01' AS day",
        "if(id < 99, id, raise_error('lost')) AS amount",
    )
    with pytest.raises(PySparkException):
        getattr(table, write)(failing_df, {"batch": 1})
    assert values(table.read(), "name") == ["a"]
    assert table.progress() == {"batch": 0}


@pytest.mark.parametrize(
    "columns, offending",
    [
        (["name", "day"], ["amount"]),
        (["*", "1 AS extra"], ["extra"]),
        (["name", "day", "CAST(amount AS int) AS amount"], ["amount"]),
        (["name AS title", "day", "amount"], ["name", "title"]),
        (["*", "name"], ["name"]),
    ],
)
def test_schema_mismatch_error_lists_offending_columns(
    warehouse, ledger, columns, offending
):
    table = warehouse.table(UNPARTITIONED_SPEC)
    with pytest.raises(SchemaMismatchError) as exc_info:
        table.replace(ledger(("a", JANUARY, 1)).selectExpr(*columns))
    assert exc_info.value.columns == offending
    assert not Path(table.path).exists()


def test_only_replace_allows_schema_changes(warehouse, ledger):
    warehouse.table(UNPARTITIONED_SPEC).replace(ledger(("a", JANUARY, 1)))
    evolved_table = warehouse.table(
        replace(UNPARTITIONED_SPEC, columns=f"{COLUMNS}, note string")
    )
    df = ledger(("b", JANUARY, 2)).withColumn("note", F.lit("new"))
    for write in (
        evolved_table.append,
        evolved_table.upsert,
        evolved_table.replace_partitions,
    ):
        with pytest.raises(SchemaMismatchError):
            write(df)
    evolved_table.replace(df)
    assert values(evolved_table.read(), "name", "note") == [("b", "new")]


@pytest.mark.parametrize(
    "partitioning",
    [
        None,
        partition_by_month("day"),
        partition_by_value("day"),
        partition_by_bucket("name", 4),
    ],
)
def test_upsert_replaces_rows_by_key_across_partitions(warehouse, ledger, partitioning):
    table = warehouse.table(replace(UNPARTITIONED_SPEC, partitioning=partitioning))
    table.upsert(ledger(("a", JANUARY, 1), ("b", JANUARY, 2), (None, None, 3)))
    updates_df = ledger(("a", MARCH, 10), (None, FEBRUARY, 30), ("c", JANUARY, 40))
    for _ in range(2):
        table.upsert(updates_df)
        assert values(table.read(), "name", "day", "amount") == [
            (None, FEBRUARY, 30),
            ("a", MARCH, 10),
            ("b", JANUARY, 2),
            ("c", JANUARY, 40),
        ]


def test_merge_combines_rows_and_rewrites_only_affected_partitions(warehouse, ledger):
    table = warehouse.table(MONTHLY_PARTITIONED_SPEC)
    table.replace(ledger(("a", JANUARY, 1), ("b", FEBRUARY, 2)))
    files_before = set(table.read().inputFiles())
    table.merge(
        ledger(("b", FEBRUARY, 5)),
        lambda df: df.groupBy("name", "day").agg(F.sum("amount").alias("amount")),
    )
    assert values(table.read(), "name", "amount") == [("a", 1), ("b", 7)]
    (unchanged_file,) = files_before & set(table.read().inputFiles())
    assert "month=2024-01-01" in unchanged_file
    (unused_dir,) = warehouse.unused_folders()
    assert unused_dir.endswith("month=2024-02-01") and local(unused_dir).exists()


def test_replace_partitions_preserves_other_partitions(warehouse, ledger):
    table = warehouse.table(MONTHLY_PARTITIONED_SPEC)
    table.replace(ledger(("a", JANUARY, 1), ("b", FEBRUARY, 2)))
    table.replace_partitions(ledger(("c", FEBRUARY, 3), ("d", MARCH, 4)))
    assert values(table.read(), "name") == ["a", "c", "d"]
    assert table.partitions() == ["2024-01-01", "2024-02-01", "2024-03-01"]


def test_compaction_merges_partition_files_and_preserves_rows_and_progress(
    warehouse, ledger
):
    table = warehouse.table(MONTHLY_PARTITIONED_SPEC)
    table.append(ledger(("a", JANUARY, 1), ("b", FEBRUARY, 2)))
    table.append(ledger(("b", FEBRUARY, 2)), {"batch": 1})
    files_before = set(table.read().inputFiles())
    table.compact()
    files_after = set(table.read().inputFiles())
    assert (len(files_before), len(files_after), len(files_before & files_after)) == (
        3,
        2,
        1,
    )
    assert values(table.read(), "name") == ["a", "b", "b"] and table.progress() == {
        "batch": 1
    }


def test_clustered_write_evaluates_each_row_once(spark, warehouse):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda value: call_count.add(1) or str(value))
    df = spark.range(500).select(counting_udf("id"), F.lit(JANUARY), "id")
    table = warehouse.table(replace(UNPARTITIONED_SPEC, cluster_by=("name",)))
    table.replace(df.toDF("name", "day", "amount"))
    assert call_count.value == table.read().count() == 500


def test_write_that_fails_validation_is_not_committed(warehouse, ledger):
    def validate_amounts(df):
        require_no_violations(df.filter("amount < 0"), "amounts must not be negative")

    table = warehouse.table(UNPARTITIONED_SPEC)
    table.replace(ledger(("a", JANUARY, 1)), check=validate_amounts)
    with pytest.raises(BusinessRuleError):
        table.replace(ledger(("b", JANUARY, -1)), check=validate_amounts)
    assert values(table.read(), "name") == ["a"]


def test_latest_commit_is_found_without_directory_listing(warehouse, monkeypatch):
    monkeypatch.delattr(Folder, "matching")
    writer = warehouse.table(UNPARTITIONED_SPEC)
    for batch_id in range(40):
        writer.record({"batch": batch_id})
        assert warehouse.table(UNPARTITIONED_SPEC).progress() == {"batch": batch_id}


def test_concurrent_write_conflict_fails_without_data_loss(warehouse, ledger):
    table = warehouse.table(UNPARTITIONED_SPEC)

    def simulate_concurrent_append(df):
        warehouse.table(UNPARTITIONED_SPEC).append(ledger(("fast", JANUARY, 1)))
        return df

    with pytest.raises(FileExistsError):
        table.merge(ledger(("slow", JANUARY, 1)), simulate_concurrent_append)
    assert values(table.read(), "name") == ["fast"]


def test_evolve_table_adds_and_aliases_columns_without_modifying_source(
    warehouse, ledger
):
    source_table = warehouse.table(UNPARTITIONED_SPEC)
    source_table.replace(ledger(("a", JANUARY, 1), (None, MARCH, 2)))
    source_files = source_table.read().inputFiles()
    target_table = warehouse.table(
        TableSpec("ledger_v2", f"{COLUMNS}, title string, score bigint")
    )
    for _ in range(2):
        evolve_table(source_table, target_table, renamed={"name": "title"})
        assert values(target_table.read(), "amount", "name", "title", "score") == [
            (1, "a", "a", None),
            (2, None, None, None),
        ]
    assert source_table.read().inputFiles() == source_files
    with pytest.raises(SchemaMismatchError):
        evolve_table(
            source_table,
            warehouse.table(TableSpec("narrower", "name string")),
            renamed={},
        )


def test_scratch_files_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3), "outer")
    with scratch_scope(spark):
        file, *_ = materialize(spark.range(3), "inner").inputFiles()
        assert (
            local(file).is_relative_to(local(shared_folder(spark)))
            and local(file).exists()
        )
    assert not local(file).exists()
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
