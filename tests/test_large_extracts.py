"""Tests that splitting a large CSV across tasks preserves its rows. All files are synthetic."""

import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealtrail.sources import extracts
from dealtrail.sources.extracts import load_extracts, warehouse_source, read_extract
from dealtrail.sources.raw import RAW_SCHEMAS
from tests.rows import configured, values
from tests.test_loading import EDGE_CASE_NAMES, write_extract


@pytest.fixture(autouse=True)
def small_splits(spark, monkeypatch):
    """Set the large-file threshold and split size to 1 KB, and Arrow batches to three lines."""
    monkeypatch.setattr(extracts, "WHOLE_FILE_BYTES", 1000, raising=False)
    settings = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with configured(spark, settings):
        yield


def accounts(names):
    return [{"id": name, "account_name": name, "is_deleted": "true"} for name in names]


def count_rows_per_partition(df):
    return values(df.groupBy(F.spark_partition_id()).count(), "count")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_splits_large_file_across_tasks_and_preserves_text(spark, tmp_path, line_end):
    embedded_csv = 12 * "a,b,,,,,,,,,,,true\n"
    edge_cases = [
        *EDGE_CASE_NAMES[:-1],
        embedded_csv,
        '",\n"\n,"',
        "\N{BOM}mark",
        chr(0xFFFF),
    ]
    names = [*5 * edge_cases, "x" * 2500]
    extract_dir = write_extract(tmp_path, accounts(names), line_end=line_end)
    df = read_extract(spark, f"{extract_dir}/crm_account", "crm_account")
    assert values(df, "id", "account_name", "is_deleted") == sorted(
        (n, n, True) for n in names
    )
    assert max(count_rows_per_partition(df)) <= 30


def test_split_read_matches_unsplit_read_for_malformed_quotes_and_mixed_files(
    spark, tmp_path, monkeypatch
):
    header = ",".join(StructType.fromDDL(RAW_SCHEMAS["crm_account"]).names).encode()
    fields = [
        b'5" disk',
        b'"a"b"',
        b'"a" "b',
        b' "c',
        b'"\n"',
        b'",\n\n\n\n,"',
        b'""',
        b"\xff",
    ]
    rng = random.Random(1)
    for name, prefix, num_rows in (
        ("a", b"\xef\xbb\xbf", 150),
        ("b", b"\n", 150),
        ("small", b"", 3),
    ):
        lines = (
            b",".join(rng.choices(fields, k=4)) + 9 * b"," for _ in range(num_rows)
        )
        (tmp_path / f"{name}.csv").write_bytes(
            prefix + b"\n".join([header, b"", *lines])
        )
    split_df = read_extract(spark, str(tmp_path), "crm_account")
    monkeypatch.setattr(extracts, "WHOLE_FILE_BYTES", 10**6)
    unsplit_df = read_extract(spark, str(tmp_path), "crm_account")
    expected = values(unsplit_df, *unsplit_df.columns)
    assert len(expected) == 303 and values(split_df, *split_df.columns) == expected


@pytest.mark.parametrize("fault", ["swapped header", "bad number"])
def test_malformed_large_file_leaves_existing_table_unchanged(
    warehouse, tmp_path, fault
):
    load_extracts(
        write_extract(tmp_path / "good", [{"id": "old"}]), warehouse, ["crm_account"]
    )
    first, second, *rest = StructType.fromDDL(RAW_SCHEMAS["crm_account"]).names
    header = [second, first, *rest] if fault == "swapped header" else None
    last_row = {"number_of_employees": "many" if fault == "bad number" else "7"}
    extract_dir = write_extract(
        tmp_path / "bad", [*accounts(50 * ["new"]), last_row], header=header
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        load_extracts(extract_dir, warehouse, ["crm_account"])
    assert values(warehouse_source(warehouse)("crm_account"), "id") == ["old"]
