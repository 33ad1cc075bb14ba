"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Unlike cached blocks they outlive a lost executor, and as Parquet they give later steps column
pruning and a true size from which Spark decides what it can broadcast.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from dealtrail.sources.files import TempFolder

_scoped_folder: ContextVar[TempFolder | None] = ContextVar(
    "scoped_folder", default=None
)
_application_folders: dict[tuple[str, str], TempFolder] = {}


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dealtrail-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, deleted when the enclosing ``scratch_scope`` or application exits."""
    folder = _scoped_folder.get()
    if folder is None:
        parent = shared_folder(spark)
        cache_key = (spark.sparkContext.applicationId, parent)
        if cache_key not in _application_folders:
            _application_folders[cache_key] = TempFolder(spark, parent)
        folder = _application_folders[cache_key]
    return f"{folder.path}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit. Required for long-running jobs."""
    folder = TempFolder(spark, shared_folder(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def get_compressed_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that uses Zstandard unless the session configures a Parquet codec.

    Spark's default, Snappy, can't compress the hexadecimal keys that make up much of these tables.
    """
    codec = rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return rows.write.option("compression", codec)


def materialize(rows: DataFrame, label: str, compact: bool = False) -> DataFrame:
    """Eagerly write ``rows`` to scratch Parquet files and read them back to truncate lineage.

    ``compact`` applies the same compression as warehouse tables, at a small cost in write time.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    (get_compressed_writer(rows) if compact else rows.write).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
