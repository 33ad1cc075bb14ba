"""Read incoming files as a stream and apply each micro-batch to stored tables exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from dealtrail.sources.raw import RAW_SCHEMAS
from dealtrail.sources.scratch import scratch_scope
from dealtrail.sources.tables import CommitMetadata, StoredTable

FILES_PER_BATCH = 1000
# Fan-in for tiered compaction: this many writes in one tier are compacted into one in the next.
# Each row is rewritten only a few times over a stream's lifetime, and readers open few folders.
COMPACTION_WIDTH = 16

BatchHandler = Callable[[DataFrame, CommitMetadata], None]
"""Applies a micro-batch to one table, in a single commit that includes the progress metadata."""


def create_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a recursive file stream reader that processes each file once, regardless of age."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return reader.option("maxFilesPerTrigger", files_per_batch)


def read_raw_stream(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a raw table's Parquet files as they arrive in ``source_dir``."""
    return create_file_stream_reader(
        spark, RAW_SCHEMAS[table_name], files_per_batch
    ).parquet(source_dir)


def write_stream_to_tables(
    stream_df: DataFrame,
    handlers: Mapping[StoredTable, BatchHandler],
    every: str | None = None,
) -> StreamingQuery:
    """Start writing a stream to tables, at an interval such as ``"5 minutes"`` or until drained.

    On restart, Spark replays the unfinished batch, and tables that already committed it skip it.
    The checkpoint is stored in the first table's folder so that batch IDs stay in sync with the
    data.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for table, handler in handlers.items():
            if table.progress().get("batch", -1) < batch_id:
                with scratch_scope(table.spark):
                    handler(batch_df, {"batch": batch_id})
                table.compact(last_writes=_count_writes_to_compact(batch_id + 1))

    checkpoint_path = f"{next(iter(handlers)).path}/stream"
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )
    return writer.trigger(**trigger).start()


def _count_writes_to_compact(batch_count: int) -> int:
    """Return the number of recent writes to compact after ``batch_count`` batches."""
    if batch_count % COMPACTION_WIDTH:
        return 1
    return (
        COMPACTION_WIDTH - 1 + _count_writes_to_compact(batch_count // COMPACTION_WIDTH)
    )
