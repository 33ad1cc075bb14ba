"""Document scoring by similarity to a target set relative to the background corpus.

The score is the cross-entropy difference of Moore and Lewis, "Intelligent Selection of Language
Model Training Data" (2010). The two n-gram models share the same vocabulary, order and
smoothing, and the background counts are scaled to the size of the target. Every document is
counted and no n-gram is pruned; the counts remain distributed across the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtrail.errors import BadArgument
from dealtrail.functions.frames import union_by_name
from dealtrail.functions.joins import skew_join
from dealtrail.llm.support import ragged
from dealtrail.llm.support.batches import map_cogroups, map_groups
from dealtrail.llm.support.findings import DOCUMENT_KEY, select_document_keys
from dealtrail.llm.support.shared_counts import (
    HOP_BITS,
    REQUEST_SCHEMA,
    Route,
    KeyCounter,
    build_responses,
)
from dealtrail.llm.support.words import (
    ALPHANUMERIC,
    NO_HISTORY,
    PUNCTUATION,
    TEXT_START,
    mix64,
    ngrams,
    split_words,
    append_end_tokens,
)

SCORE_SCHEMA = (
    "doc_id long, in_target boolean, n_tokens long, n_unknown long, "
    "target_bits double, background_bits double, score double"
)
BLOCK_BYTES = 2 << 20
# Per-row overhead added to the text size, which limits the number of short texts in a block.
ROW_BYTES = 32
UNKNOWN_WORD = np.uint64(1)


def cross_entropy_difference(
    documents: DataFrame,
    target: DataFrame,
    order: int = 2,
    min_target_count: int = 2,
    smoothing: float = 2000.0,
    block_bytes: int = BLOCK_BYTES,
    hop_bits: int = HOP_BITS,
) -> DataFrame:
    """Score each row against the documents whose ``doc_id`` is in ``target``; lower is more similar.

    ``target_bits`` and ``background_bits`` are the mean loss per token, and ``score`` is the first
    minus the second. Tokens are ASCII-lowercased words, runs of punctuation, and an end-of-text
    token, so null or empty text has one token. Tokens that occur fewer than ``min_target_count``
    times in the target map to a single unknown token. Each n-gram context gets ``smoothing``
    pseudo-counts, distributed according to the next lower-order model (Dirichlet smoothing).

    Scoring is leave-one-out: a row's own counts are excluded, so target rows have no advantage.
    Duplicate rows each count, duplicates in ``target`` do not, and rows with a null id count only
    as background. An empty target gives all rows a score of 0. Long texts are not truncated, other
    columns are ignored, and empty input produces empty output.

    Each task processes about ``block_bytes`` of text at a time, uses roughly 80 times that in
    memory, and exchanges counts with at most ``2 ** hop_bits`` shards.
    """
    if min(order, smoothing, block_bytes, hop_bits) <= 0:
        raise BadArgument(
            "the order, the smoothing and the sizes of tasks must be positive"
        )
    total_bytes = documents.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES)
    ).first()[0]
    route = Route(ceil((total_bytes or 1) / block_bytes), hop_bits)
    models = _NgramModels(order, min_target_count, smoothing, route)
    # Union target marker rows with the texts to avoid shuffling all text in a join with the target.
    target_markers = skew_join(
        select_document_keys(documents), target.select("doc_id"), "doc_id", "left_semi"
    )
    rows = union_by_name(
        [
            select_document_keys(documents, "text"),
            target_markers.withColumn("mark", F.lit(True)),
        ]
    )
    block_id = F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(route.blocks)).alias("block")
    blocks = rows.select(block_id, "doc_id", "text", "mark").repartition("block")

    def aggregate_counts(requests: DataFrame) -> DataFrame:
        return build_responses(requests, route).withColumnRenamed("sender", "block")

    word_counts = aggregate_counts(
        map_groups(blocks, ["block"], models.count_words, REQUEST_SCHEMA)
    )
    ngram_counts = aggregate_counts(
        map_cogroups(blocks, word_counts, "block", models.count_ngrams, REQUEST_SCHEMA)
    )
    responses = union_by_name(
        [word_counts.withColumn("of_words", F.lit(True)), ngram_counts]
    )
    return map_cogroups(blocks, responses, "block", models.score, SCORE_SCHEMA)


class _DocumentBlock:
    """A block of tokenized documents; ``weights`` has a target row and a background row."""

    def __init__(self, rows: pa.Table, route: Route):
        is_text = pc.is_null(rows["mark"])
        texts = rows.filter(is_text)
        target_ids = rows["doc_id"].filter(pc.invert(is_text))
        self.number = rows["block"][0].as_py()
        self.ids = texts["doc_id"].combine_chunks()
        self.in_target = pc.is_in(self.ids, target_ids.combine_chunks())
        self.weights = np.stack((np.asarray(self.in_target), np.ones(len(texts))))
        words = split_words(texts["text"], ALPHANUMERIC, PUNCTUATION)
        self.hashes = words.hashes
        self.bounds = words.bounds
        self.words = KeyCounter.of(words.hashes, route)


@dataclass(frozen=True)
class _NgramModels:
    order: int
    min_target_count: int
    smoothing: float
    route: Route

    def count_words(self, rows: pa.Table) -> list:
        block = _DocumentBlock(rows, self.route)
        target_weights = block.weights[:1, ragged.parent_indices(block.bounds)]
        return block.words.request(self.route, block.number, target_weights)

    def count_ngrams(self, rows: pa.Table, word_responses: pa.Table) -> list:
        block = _DocumentBlock(rows, self.route)
        counter, doc_indices, event_counts = self._events(
            block, self._known(block, word_responses)
        )
        return counter.request(
            self.route, block.number, block.weights[:, doc_indices] * event_counts
        )

    def score(self, rows: pa.Table, responses: pa.Table) -> list:
        block = _DocumentBlock(rows, self.route)
        is_word_response = pc.is_valid(responses["of_words"])
        in_vocab = self._known(block, responses.filter(is_word_response))
        counter, doc_indices, event_counts = self._events(block, in_vocab)
        counts = counter.totals(responses.filter(pc.invert(is_word_response)), kinds=2)
        lengths = np.diff(block.bounds) + 1
        n_docs, n_tokens = len(lengths), lengths.sum()
        corpus_sizes = counts[:, :1].copy()
        base_probs = counts[1, 2 * n_docs :][:n_tokens] / counts[1, 0]

        doc_key_ids = np.unique_inverse(
            doc_indices * len(counter.keys) + counter.slots
        ).inverse_indices
        counts -= (
            block.weights[:, doc_indices]
            * np.bincount(doc_key_ids, event_counts)[doc_key_ids]
        )
        counts *= corpus_sizes[0] / np.maximum(corpus_sizes, 1)

        token_doc_indices = doc_indices[-n_tokens:]
        doc_starts = ragged.bounds_from_lengths(lengths)[:-1]
        probs, context_counts = base_probs, counts[:, token_doc_indices]
        for ngram_counts in np.split(counts[:, 2 * n_docs :], self.order, axis=1):
            probs = (ngram_counts + self.smoothing * probs) / (
                context_counts + self.smoothing
            )
            context_counts = np.roll(ngram_counts, 1, axis=1)
            context_counts[:, doc_starts] = counts[:, n_docs : 2 * n_docs]
        cross_entropies = [
            np.bincount(token_doc_indices, -np.log2(model_probs)) / lengths
            for model_probs in probs
        ]
        n_unknown = ragged.totals(~in_vocab, block.bounds)
        return [
            block.ids,
            block.in_target,
            lengths,
            n_unknown,
            *cross_entropies,
            cross_entropies[0] - cross_entropies[1],
        ]

    def _known(self, block: _DocumentBlock, word_responses: pa.Table) -> np.ndarray:
        return block.words.totals(word_responses, kinds=1)[0] >= self.min_target_count

    def _events(
        self, block: _DocumentBlock, in_vocab: np.ndarray
    ) -> tuple[KeyCounter, np.ndarray, np.ndarray]:
        """Return a counter over the block's events, plus each event's document index and count.

        Events are laid out as document lengths, then document starts, then n-grams by order.
        """
        tokens, bounds = append_end_tokens(
            np.where(in_vocab, block.hashes, UNKNOWN_WORD), block.bounds
        )
        doc_range = np.arange(len(bounds) - 1)
        ngram_keys = [
            mix64(hashes + n)
            for n, hashes in enumerate(ngrams(tokens, bounds, self.order))
        ]
        keys = np.concatenate(
            [np.repeat([NO_HISTORY, TEXT_START], len(doc_range)), *ngram_keys]
        )
        event_counts = np.ones(len(keys))
        event_counts[doc_range] = np.diff(bounds)
        doc_indices = np.concatenate(
            [doc_range, doc_range, *[ragged.parent_indices(bounds)] * self.order]
        )
        return KeyCounter.of(keys, self.route), doc_indices, event_counts
