"""Detect benchmark contamination in a corpus using a positional inverted index.

The index is partitioned by document: each row is a segment covering a few megabytes of text, with
sorted terms and delta-encoded positions. It is built without a shuffle, posting lists are bounded
by the segment size, and a stored index can be reused across benchmarks. A phrase query starts from
its rarest term in the segment and intersects the other offset-adjusted posting lists, rarest first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtrail.errors import BadArgument
from dealtrail.functions.frames import union_by_name
from dealtrail.functions.joins import skew_join
from dealtrail.llm.support import ragged
from dealtrail.llm.support.batches import map_batches
from dealtrail.llm.support.findings import (
    DOCUMENT_KEY,
    select_document_keys,
    stored,
    join_findings,
)
from dealtrail.llm.support.words import ALPHANUMERIC, split_words
from dealtrail.sources.scratch import materialize, new_scratch_path

SEGMENT_SCHEMA = (
    "documents array<struct<doc_id long, text_hash long, n_words long>>, "
    "terms binary, frequencies binary, positions binary"
)
MATCH_SCHEMA = "doc_id long, text_hash long, item_id string, start long, end long"
WINDOWS_PER_BLOCK = 500_000
CANDIDATE_BATCH_SIZE = 500_000
# A posting is packed into one integer: segment-local term id in the high bits, position in the low.
POSITION_BITS = 32
POSITION_MASK = (1 << POSITION_BITS) - 1


def build_index(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Index every word in every row and write the index to a new directory or scratch storage.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Null text has
    no words. Duplicate rows and rows with null ids are included, and text longer than a segment is
    indexed in full. Other columns are ignored. Empty input produces an empty index.
    """
    spark = documents.sparkSession
    path = path or new_scratch_path(spark, "word-index")
    map_batches(
        select_document_keys(documents, "text"), _build_index_segment, SEGMENT_SCHEMA
    ).write.parquet(path)
    return spark.read.schema(SEGMENT_SCHEMA).parquet(path)


def find_matches(
    index: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    windows_per_block: int = WINDOWS_PER_BLOCK,
) -> DataFrame:
    """Find spans in indexed documents that match benchmark ``items`` (``item_id`` and ``text``).

    Each sliding window of ``window`` words is searched as a phrase, and shorter items are searched
    in full. Words must occur in order, with at most ``slop`` extra words in between. Overlapping or
    adjacent matches of an item are merged into one row of ``doc_id``, ``text_hash``, ``item_id``
    (as a string) and the zero-based word offsets ``start`` and ``end`` (exclusive). Duplicate
    document rows produce duplicate matches.

    Items with no words match nothing, and duplicate items count once.

    Windows are broadcast in blocks of about ``windows_per_block``, and each block scans the index
    once. An item split across blocks may produce overlapping spans.
    """
    if window < 1 or slop < 0:
        raise BadArgument(
            "a window needs at least one word, and slop can't be negative"
        )
    item_texts = items.select(F.col("item_id").cast("string"), "text")
    raw_windows = map_batches(
        item_texts, partial(_extract_windows, window), "item_id string, terms binary"
    )
    windows = materialize(raw_windows.distinct(), "windows")
    n_blocks = max(1, ceil(windows.count() / windows_per_block))

    def search_block(block: int) -> DataFrame:
        block_windows = windows.filter(
            F.pmod(F.xxhash64("item_id", "terms"), F.lit(n_blocks)) == block
        )
        phrases_bc = index.sparkSession.sparkContext.broadcast(
            _PhraseBatch.by_length(block_windows.toArrow())
        )
        return map_batches(
            index, partial(_search_segments, phrases_bc, slop), MATCH_SCHEMA
        )

    return union_by_name(map(search_block, range(n_blocks)))


def summarize_contamination(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``n_words``, ``n_hit`` (words in matches) and sorted ``item_ids`` per indexed row.

    Items with a null id count towards ``n_hit`` but are omitted from ``item_ids``.
    """
    hit_count_sql = """aggregate(
        sort_array(collect_set(struct(start, end))),
        struct(0L AS words, 0L AS reach),
        (done, next) -> struct(
            done.words + greatest(next.end - greatest(next.start, done.reach), 0) AS words,
            greatest(next.end, done.reach) AS reach)
    ).words"""
    match_stats = matches.groupBy(*DOCUMENT_KEY).agg(
        F.expr(hit_count_sql).alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    joined = skew_join(
        index.select(F.inline("documents")), match_stats, DOCUMENT_KEY, nulls_match=True
    )
    return joined.selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "n_hit IS NOT NULL AS contaminated",
    )


def decontaminate(
    documents: DataFrame, items: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows whose text matches any of the benchmark ``items``, leaving the rest unchanged."""

    def find_contaminated_keys() -> DataFrame:
        matches = find_matches(build_index(documents), items, window, slop)
        return matches.select(*DOCUMENT_KEY).distinct()

    contaminated_keys = stored(
        documents.sparkSession, "contaminated", find_contaminated_keys
    )
    return join_findings(documents, contaminated_keys, "left_anti").select("row.*")


def _build_index_segment(batch: pa.RecordBatch) -> Iterator[list]:
    words = split_words(batch["text"], ALPHANUMERIC)
    terms, term_ids, frequencies = np.unique(
        words.hashes, return_inverse=True, return_counts=True
    )
    positions = (
        np.sort(term_ids << POSITION_BITS | np.arange(len(term_ids))) & POSITION_MASK
    )
    posting_lists, _ = ragged.flatten_bytes(
        ragged.pack_sorted(positions, ragged.bounds_from_lengths(frequencies))
    )
    documents = batch.select(DOCUMENT_KEY).append_column(
        "n_words", pa.array(np.diff(words.bounds))
    )
    segment_bounds = np.array([0, len(terms)])
    yield [
        pa.ListArray.from_arrays([0, len(batch)], documents.to_struct_array()),
        ragged.pack_sorted(terms, segment_bounds),
        ragged.pack(frequencies, segment_bounds),
        [posting_lists.tobytes()],
    ]


def _extract_windows(window: int, batch: pa.RecordBatch) -> Iterator[list]:
    words = split_words(batch["text"], ALPHANUMERIC)
    lengths = np.diff(words.bounds)
    window_counts = np.where(lengths > 0, np.maximum(lengths - window + 1, 1), 0)
    item_indices = ragged.parent_indices(ragged.bounds_from_lengths(window_counts))
    widths = np.minimum(lengths, window)[item_indices]
    terms = words.hashes[
        ragged.ranges(ragged.ranges(words.bounds[:-1], window_counts), widths)
    ]
    yield [
        batch["item_id"].take(item_indices),
        ragged.to_binary_column(terms, ragged.bounds_from_lengths(widths)),
    ]


class _PhraseBatch(NamedTuple):
    """Equal-length windows, stored as rows of indices into ``terms`` with each row's source item."""

    terms: np.ndarray
    rows: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def by_length(cls, windows: pa.Table) -> list[_PhraseBatch]:
        windows = windows.sort_by("item_id")
        encoded_ids = (
            windows["item_id"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        data, offsets = ragged.flatten_bytes(windows["terms"])
        hashes = data.view(np.uint64)
        starts = offsets[:-1] // 8
        lengths = np.diff(offsets) // 8
        batches = []
        for length in np.unique(lengths):
            window_indices = np.flatnonzero(lengths == length)
            terms, rows = np.unique_inverse(
                hashes[starts[window_indices, None] + np.arange(length)]
            )
            item_indices = encoded_ids.indices.to_numpy()[window_indices].astype(
                np.int64
            )
            batches.append(
                cls(terms, rows.astype(np.int32), item_indices, encoded_ids.dictionary)
            )
        return batches


class _IndexSegment:
    """A decoded index row. Word positions are relative to the segment, not to each document."""

    def __init__(self, row: pa.RecordBatch):
        self.documents = row["documents"].flatten()
        self.starts = ragged.bounds_from_lengths(
            self.documents.field("n_words").to_numpy()
        )
        self._terms = ragged.unpack_sorted(row["terms"])[0]
        self._frequencies = ragged.unpack(row["frequencies"])[0].view(np.int64)
        self._lists = ragged.bounds_from_lengths(self._frequencies)
        prefix_sums = ragged.bounds_from_lengths(ragged.unpack(row["positions"])[0])
        bases = (np.arange(len(self._terms)) << POSITION_BITS) - prefix_sums[
            self._lists[:-1]
        ]
        postings = prefix_sums[1:] + np.repeat(bases, self._frequencies)
        self._postings = np.append(postings, np.iinfo(np.int64).max)

    def occurrences(
        self, phrases: _PhraseBatch, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the item index, document index, start and end of each match, in bounded batches."""
        term_ids = ragged.find(self._terms, phrases.terms)[phrases.rows]
        candidates = np.flatnonzero((term_ids < len(self._terms)).all(axis=1))
        cumulative_cost = np.cumsum(
            self._frequencies[term_ids[candidates]].min(axis=1) * (slop + 1)
        )
        for chunk in np.split(
            candidates, ragged.run_bounds(cumulative_cost // CANDIDATE_BATCH_SIZE)[1:-1]
        ):
            phrase_indices, starts = self._intersect(term_ids[chunk], slop)
            ends = starts
            for next_term_ids in term_ids[chunk].T:
                ends = self._next_position(next_term_ids[phrase_indices], ends) + 1
            doc_indices = np.searchsorted(self.starts, starts, "right") - 1
            is_match = ends <= np.minimum(
                starts + term_ids.shape[1] + slop, self.starts[doc_indices + 1]
            )
            yield phrases.items[chunk][phrase_indices[is_match]], doc_indices[
                is_match
            ], starts[is_match], ends[is_match]

    def _intersect(
        self, term_ids: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return phrase indices and starts where each term is at most ``slop`` past its offset."""
        rarest_first = np.argsort(self._frequencies[term_ids], axis=1)
        anchors = term_ids[np.arange(len(term_ids)), rarest_first[:, 0]]
        counts = self._frequencies[anchors]
        phrase_indices = ragged.parent_indices(ragged.bounds_from_lengths(counts))
        positions = (
            self._postings[ragged.ranges(self._lists[anchors], counts)] & POSITION_MASK
        )
        starts = np.subtract.outer(
            positions - rarest_first[phrase_indices, 0], np.arange(slop + 1)
        ).ravel()
        phrase_indices = np.repeat(phrase_indices, slop + 1)[starts >= 0]
        starts = starts[starts >= 0]
        for offsets in rarest_first.T:
            offset = offsets[phrase_indices]
            next_positions = self._next_position(
                term_ids[phrase_indices, offset], starts + offset
            )
            within_slop = (next_positions <= starts + offset + slop * (offset > 0)) & (
                next_positions < self.starts[-1]
            )
            phrase_indices = phrase_indices[within_slop]
            starts = starts[within_slop]
        return phrase_indices, starts

    def _next_position(
        self, term_ids: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each term's next position, or the segment length if there is none."""
        bases = term_ids << POSITION_BITS
        next_postings = self._postings[
            np.searchsorted(self._postings, bases + min_positions)
        ]
        return np.minimum(next_postings - bases, self.starts[-1])


def _search_segments(
    block: Broadcast, slop: int, segments: pa.RecordBatch
) -> Iterator[list]:
    for row_index in range(len(segments)):
        segment = _IndexSegment(segments.slice(row_index, 1))
        for phrases in block.value:
            for matches in segment.occurrences(phrases, slop):
                item_indices, doc_indices, starts, ends = _merge_overlapping_spans(
                    *matches
                )
                yield [
                    *(
                        segment.documents.field(name).take(doc_indices)
                        for name in DOCUMENT_KEY
                    ),
                    phrases.item_ids.take(item_indices),
                    starts - segment.starts[doc_indices],
                    ends - segment.starts[doc_indices],
                ]


def _merge_overlapping_spans(
    item_indices: np.ndarray,
    doc_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((starts, item_indices))
    item_indices = item_indices[order]
    doc_indices = doc_indices[order]
    starts = starts[order]
    max_ends = (
        np.maximum.accumulate(item_indices << POSITION_BITS | ends[order])
        & POSITION_MASK
    )
    bounds = ragged.run_bounds(
        item_indices, doc_indices, np.cumsum(starts > np.roll(max_ends, 1))
    )
    return (
        item_indices[bounds[:-1]],
        doc_indices[bounds[:-1]],
        starts[bounds[:-1]],
        max_ends[bounds[1:] - 1],
    )
