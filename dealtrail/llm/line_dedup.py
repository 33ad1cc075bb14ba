"""Line-level deduplication of boilerplate such as menus, banners and footers.

Only line hashes are sorted. They are range-partitioned by hash, document and position to avoid
skew: a line that makes up a third of the corpus is spread over a third of the tasks. Each task
streams through its range, where a line's first occurrence identifies the document that keeps it.
The result is a run-length encoded keep bitmap per document, which can be stored and applied later.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from dealtrail.errors import BadArgument
from dealtrail.functions.joins import skew_join
from dealtrail.llm.support.batches import map_batches
from dealtrail.llm.support.findings import (
    DOCUMENT_KEY,
    select_document_keys,
    stored,
    join_findings,
)
from dealtrail.llm.support.ragged import parent_indices, ranges, run_bounds
from dealtrail.sources.scratch import materialize

LINE_POSITION_COLUMNS = (*DOCUMENT_KEY, "n_lines", "position")
OCCURRENCE_SCHEMA = (
    "line_hash binary, doc_id long, text_hash long, n_lines int, position int"
)


def dedupe_lines(
    documents: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Remove lines duplicated across documents; see ``keep_bitmaps`` and ``apply_bitmaps``."""
    return apply_bitmaps(documents, keep_bitmaps(documents, min_chars, min_documents))


def keep_bitmaps(
    documents: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Compute a bitmap of lines to keep for each document that has lines to drop.

    Text is split on line feeds, and lines are compared after ASCII whitespace trimming and ASCII
    lowercasing. A line of at least ``min_chars`` characters that occurs under at least
    ``min_documents`` ids is kept only under the highest id, which retains all its occurrences.

    Returns ``doc_id``, ``text_hash`` and ``keep_runs``, the bitmap's runs of set bits as ``start``
    (zero-based) and ``length``. Rows that share an id count as one document and get one bitmap per
    distinct text. Rows with a null id are not counted and have no lines dropped.
    """
    if min_documents < 2:
        raise BadArgument("a repeated line needs at least two documents")

    def compute_bitmaps() -> DataFrame:
        texts = select_document_keys(documents, "text").filter("doc_id IS NOT NULL")
        line_hashes = map_batches(
            texts, partial(_hash_lines, min_chars), OCCURRENCE_SCHEMA
        )
        sort_keys = ("line_hash", F.desc("doc_id"), "position")
        partitioned = materialize(line_hashes, "lines").repartitionByRange(*sort_keys)
        sorted_hashes = partitioned.sortWithinPartitions(*sort_keys)
        schema = f"{OCCURRENCE_SCHEMA}, holders long, certain boolean"
        candidates = map_batches(
            sorted_hashes, partial(_find_duplicate_candidates, min_documents), schema
        )
        return _build_keep_bitmaps(
            _resolve_dropped_lines(materialize(candidates, "repeats"), min_documents)
        )

    return stored(documents.sparkSession, "keep-bitmaps", compute_bitmaps)


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each row's ``text`` to its kept lines, and add ``n_lines`` and ``n_dropped``.

    Null or empty text counts as one empty line and is unchanged. Text with every line dropped
    becomes empty, and there is no limit on text or line length. Existing columns named like the two
    counts are replaced, all others pass through, and empty input produces empty output.
    """
    joined = join_findings(documents, bitmaps).selectExpr(
        "row", "keep_runs", r"split(coalesce(row.text, ''), '\n') AS lines"
    )
    kept_lines = F.expr(
        "flatten(transform(keep_runs, run -> slice(lines, run.start + 1, run.length)))"
    )
    n_kept = F.expr("aggregate(keep_runs, 0L, (total, run) -> total + run.length)")
    n_lines = F.size("lines").cast("long")
    updated_row = (
        F.col("row")
        .withField("text", F.coalesce(F.array_join(kept_lines, "\n"), "row.text"))
        .withField("n_lines", n_lines)
        .withField("n_dropped", F.coalesce(n_lines - n_kept, F.lit(0)))
    )
    return joined.select(updated_row.alias("row")).select("row.*")


def _hash_lines(min_chars: int, batch: pa.RecordBatch) -> Iterator[list]:
    lines = pc.split_pattern(pc.ascii_lower(batch["text"].fill_null("")), "\n")
    normalized = pc.ascii_trim_whitespace(lines.flatten())
    line_counts = lines.value_lengths()
    eligible_indices = np.flatnonzero(
        pc.utf8_length(normalized).to_numpy() >= min_chars
    )
    row_indices = lines.value_parent_indices().take(eligible_indices)
    yield [
        [
            xxh3_128_digest(line)
            for line in normalized.take(eligible_indices).cast(pa.binary()).to_pylist()
        ],
        *(
            column.take(row_indices)
            for column in (batch["doc_id"], batch["text_hash"], line_counts)
        ),
        ranges(0, line_counts.to_numpy())[eligible_indices],
    ]


def _find_duplicate_candidates(
    min_documents: int, batch: pa.RecordBatch
) -> Iterator[list]:
    """Yield a sorted batch's confirmed duplicates (``certain``) and unresolved boundary rows.

    Only the first and last line hash can continue into another batch, and each leaves fewer than
    ``min_documents`` documents unresolved.
    """
    line_ids = batch["line_hash"].dictionary_encode().indices.to_numpy()
    doc_ids = batch["doc_id"].to_numpy()
    bounds = run_bounds(line_ids)
    run_ids = parent_indices(bounds)
    doc_counts = np.bincount(run_ids[run_bounds(line_ids, doc_ids)[:-1]])[run_ids]
    is_duplicate = (doc_counts >= min_documents) & (doc_ids != doc_ids[bounds[run_ids]])
    is_candidate = is_duplicate | (run_ids == 0) | (run_ids == len(bounds) - 2)
    yield [
        *batch.filter(is_candidate).columns,
        doc_counts[is_candidate],
        is_duplicate[is_candidate],
    ]


def _resolve_dropped_lines(candidates: DataFrame, min_documents: int) -> DataFrame:
    """Resolve lines at batch boundaries and return the positions of all lines to drop."""
    unresolved = candidates.filter("NOT certain")
    boundary_lines = unresolved.groupBy("line_hash").agg(
        F.max("doc_id").alias("keeper"),
        (
            F.greatest(F.max("holders"), F.count_distinct("doc_id")) >= min_documents
        ).alias("common"),
    )
    boundary_duplicates = skew_join(
        unresolved,
        boundary_lines.filter("common"),
        "line_hash",
        "inner",
        "doc_id < keeper",
    )
    return (
        candidates.filter("certain")
        .select(*LINE_POSITION_COLUMNS)
        .union(boundary_duplicates.select(*LINE_POSITION_COLUMNS))
    )


def _build_keep_bitmaps(dropped_lines: DataFrame) -> DataFrame:
    gaps = dropped_lines.groupBy(*DOCUMENT_KEY, "n_lines").agg(
        F.sort_array(F.collect_set("position")).alias("gaps")
    )
    runs = F.zip_with(
        F.array_prepend("gaps", -1),
        F.array_append("gaps", F.col("n_lines")),
        lambda low, high: F.struct(
            (low + 1).alias("start"), (high - low - 1).alias("length")
        ),
    )
    return gaps.select(
        *DOCUMENT_KEY, F.filter(runs, lambda run: run.length > 0).alias("keep_runs")
    )
