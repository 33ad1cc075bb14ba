"""Split large CSV files into chunks at record boundaries so they can be parsed in parallel.

A line break ends a record only outside quotes, and a task that starts mid-file doesn't know its
quote state. Each batch of lines is therefore evaluated for both initial states, and a window over
only the resulting flags resolves the actual state.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealtrail.sources.scratch import materialize, new_scratch_path

CHUNKS_PER_FILE = 10

# As in Spark's reader, a quote opens a value only at the start of a field.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,\n]*+'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\n"
_COMPLETE_RECORDS_PATTERN = rf"\A(?:{_RECORD_PATTERN})*+\z"
_FIRST_RECORD_OR_ALL_PATTERN = rf"\A(?:{_RECORD_PATTERN}|(?s:.++))"

_POSITION_COLUMNS = ["file", "block", "line"]


def split_into_chunks(lines_df: DataFrame) -> tuple[str, str]:
    """Write an LF-delimited text scan of CSV files to two scratch folders of small CSV files.

    Return both paths. The first folder contains each file's first chunk, including the header, and
    the second contains all remaining records.
    """
    chunks_df = _align_to_record_boundaries(_batch_lines(lines_df))

    def write_chunks(condition: str, chunks_per_file: int) -> str:
        output_path = new_scratch_path(lines_df.sparkSession, "csv-pieces")
        # Prepend a blank line so a value's leading U+FEFF isn't read as a byte order mark.
        text_df = chunks_df.filter(condition).select(F.concat(F.lit("\n"), "text"))
        text_df.write.option("maxRecordsPerFile", chunks_per_file).text(
            output_path, compression="lz4"
        )
        return output_path

    return write_chunks("piece = 1", 1), write_chunks("piece > 1", CHUNKS_PER_FILE)


def _batch_lines(lines_df: DataFrame) -> DataFrame:
    """Concatenate consecutive lines within each Arrow batch, keeping their file position."""

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = pa.table(batch).group_by(["file", "block"], use_threads=False)
            grouped_lines = blocks.aggregate([("line", "min"), ("text", "list")])
            text = pc.binary_join(
                grouped_lines["text_list"], pa.scalar(b"", batch["text"].type)
            )
            columns = [
                grouped_lines["file"],
                grouped_lines["block"],
                grouped_lines["line_min"],
                text,
            ]
            yield from pa.table(columns, schema=batch.schema).to_batches()

    indexed_df = lines_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        F.concat("value", F.lit("\n")).cast("binary").alias("text"),
    )
    batches_df = indexed_df.mapInArrow(
        concat_lines, "file string, block bigint, line bigint, text binary"
    )
    return batches_df.withColumn("text", F.col("text").cast("string"))


def _align_to_record_boundaries(batches_df: DataFrame) -> DataFrame:
    """Build chunks of complete records, moving each split record to the chunk where it starts."""
    quote_prefixed_text = F.concat(F.lit('"'), "text")
    quote_flags = {
        "opens": ~F.col("text").rlike(_COMPLETE_RECORDS_PATTERN),
        "stays_open": ~quote_prefixed_text.rlike(_COMPLETE_RECORDS_PATTERN),
        "ends_record": quote_prefixed_text.rlike(rf"\A{_RECORD_PATTERN}"),
    }
    flagged_df = materialize(
        batches_df.withColumns(quote_flags), "csv-runs", compact=True
    )
    resolved_df = flagged_df.join(
        F.broadcast(_resolve_quote_states(flagged_df.drop("text"))), _POSITION_COLUMNS
    )
    continuations_df = resolved_df.filter("starts_quoted").withColumns(
        {
            "piece": F.col("piece") - F.col("ends_record").cast("int"),
            "text": F.substr(
                F.regexp_extract(quote_prefixed_text, _FIRST_RECORD_OR_ALL_PATTERN, 0),
                F.lit(2),
            ),
        }
    )
    remainder = F.when(
        F.col("starts_quoted"),
        F.regexp_replace(quote_prefixed_text, _FIRST_RECORD_OR_ALL_PATTERN, ""),
    )
    trimmed_df = resolved_df.withColumn("text", F.coalesce(remainder, "text"))
    sorted_fragments = F.sort_array(F.collect_list(F.struct("block", "line", "text")))
    merged_df = (
        trimmed_df.filter("ends_quoted")
        .unionByName(continuations_df)
        .groupBy("file", "piece")
        .agg(F.array_join(sorted_fragments["text"], "").alias("text"))
    )
    return (
        trimmed_df.filter("NOT ends_quoted")
        .select(*merged_df.columns)
        .unionByName(merged_df)
    )


def _resolve_quote_states(quote_flags_df: DataFrame) -> DataFrame:
    """Determine whether each batch starts and ends inside quotes, and which chunk it ends in.

    A batch preserves its initial quote state, toggles it, or resets it to a fixed value. The state
    is therefore derived from the most recent reset and the number of toggles since.
    """
    running_window = Window.partitionBy("file").orderBy("block", "line")
    toggle_count = F.expr("count_if(opens AND NOT stays_open)").over(running_window)
    reset_offset = F.expr(
        "last(if(opens = stays_open, int(opens) - flips, NULL), true)"
    ).over(running_window)
    return (
        quote_flags_df.withColumn("flips", toggle_count)
        .withColumn(
            "ends_quoted", (F.zeroifnull(reset_offset) + F.col("flips")) % 2 == 1
        )
        .withColumn(
            "starts_quoted", F.lag("ends_quoted", 1, False).over(running_window)
        )
        .withColumn(
            "piece",
            F.expr("count_if(ends_record OR NOT starts_quoted)").over(running_window),
        )
        .select(*_POSITION_COLUMNS, "starts_quoted", "ends_quoted", "piece")
    )
