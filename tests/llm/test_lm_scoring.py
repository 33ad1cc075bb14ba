"""Test cross-entropy difference scoring against reference n-gram models."""

import re
from collections import Counter
from math import log2
from random import Random
from statistics import mean

import numpy as np
import pytest

from dealtrail.llm.lm_scoring import cross_entropy_difference
from dealtrail.llm.queries import read_table
from dealtrail.llm.support.shared_counts import BLOCKS_PER_SHARD, KEY_BITS, Route
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_numbered_documents,
    generate_text,
    create_documents,
)


def brute_force(texts, in_target, order, smoothing):
    """Return each text's leave-one-out bits per token under the target and background models."""
    pattern = rb"[0-9a-z\x80-\xff]+|[!-/:-@\[-`{-~\n]+"
    words = [re.findall(pattern, (text or "").encode().lower()) for text in texts]
    target_counts = Counter(
        word for text, is_target in zip(words, in_target) if is_target for word in text
    )
    tokens = [
        [word if target_counts[word] >= 2 else "<unk>" for word in text] + ["</s>"]
        for text in words
    ]
    corpus_counts = Counter(token for text in tokens for token in text)

    def extract_ngrams(doc_tokens):
        padded = ["<s>"] * order + doc_tokens
        return [
            [
                (tuple(padded[pos - length : pos]), padded[pos])
                for length in range(order)
            ]
            for pos in range(order, len(padded))
        ]

    def compute_cross_entropy(held_out_id, train_ids):
        train_texts = [tokens[doc_id] for doc_id in train_ids if doc_id != held_out_id]
        ngram_counts = Counter(
            ngram
            for text in train_texts
            for ngrams in extract_ngrams(text)
            for ngram in ngrams
        )
        context_counts = Counter(context for context, _ in ngram_counts.elements())
        scale = sum(len(tokens[i]) for i in target_ids) / sum(
            len(tokens[i]) for i in train_ids
        )
        losses = []
        for ngrams in extract_ngrams(tokens[held_out_id]):
            probability = corpus_counts[ngrams[0][1]] / corpus_counts.total()
            for ngram in ngrams:
                probability = scale * ngram_counts[ngram] + smoothing * probability
                probability /= scale * context_counts[ngram[0]] + smoothing
            losses.append(-log2(probability))
        return mean(losses)

    all_ids = range(len(texts))
    target_ids = [doc_id for doc_id in all_ids if in_target[doc_id]]
    return [
        (
            compute_cross_entropy(doc_id, target_ids),
            compute_cross_entropy(doc_id, all_ids),
        )
        for doc_id in all_ids
    ]


@pytest.mark.parametrize(
    ("order", "block_bytes", "hop_bits"),
    [(1, 1000, 12), (2, 60, 12), (2, 60, 2), (3, 300, 1), (3, 1 << 20, 12)],
)
def test_cross_entropy_matches_brute_force(spark, order, block_bytes, hop_bits):
    rng = Random(1)
    texts = [
        *(generate_text(rng, rng.randint(1, 60)) for _ in range(25)),
        *EDGE_CASE_TEXTS,
    ]
    target_df = spark.range(0, 100, 3).toDF("doc_id")
    size_options = {"block_bytes": block_bytes, "hop_bits": hop_bits}
    scores_df = cross_entropy_difference(
        create_numbered_documents(spark, texts),
        target_df.union(target_df),
        order,
        smoothing=3.0,
        **size_options,
    )
    expected = brute_force(
        texts, [doc_id % 3 == 0 for doc_id in range(len(texts))], order, 3.0
    )
    assert collect_ordered_by_id(
        scores_df, "target_bits", "background_bits", "score"
    ) == [
        pytest.approx((target, background, target - background))
        for target, background in expected
    ]


def test_hot_key_routes_to_owner_with_bounded_fan_in():
    n_blocks, hop_bits, owner = 10_000, 4, 2741
    key, senders = np.array([owner << KEY_BITS | 99], np.uint64), range(n_blocks)
    for hop in (1, 2, 3):
        route = Route(n_blocks, hop_bits, hop)
        senders = Counter(route.stops(sender, key).item() for sender in senders)
        assert max(senders.values()) <= BLOCKS_PER_SHARD << hop_bits
    assert (route.open_bits, list(senders)) == (0, [owner])


def test_scores_are_zero_when_target_is_empty(spark):
    documents = create_numbered_documents(spark, ["one two", "one two", None])
    scores_df = cross_entropy_difference(documents, documents.limit(0))
    assert collect_ordered_by_id(scores_df, "n_tokens", "n_unknown", "score") == [
        (3, 2, 0),
        (3, 2, 0),
        (1, 0, 0),
    ]


def test_row_with_null_id_is_background_only(spark):
    documents = create_documents(spark, [(None, "a b"), (1, "a a"), (1, "a a")])
    scores_df = cross_entropy_difference(documents, documents)
    assert collect_ordered_by_id(scores_df, "in_target", "n_unknown") == [
        (False, 1),
        (True, 0),
        (True, 0),
    ]


def test_held_out_high_quality_documents_score_lower_than_low_quality(
    spark, medium_tables
):
    documents, labels_df = (
        read_table(spark, medium_tables, name) for name in ("documents", "labels")
    )
    scores_df = cross_entropy_difference(
        documents, labels_df.filter("quality = 1 AND doc_id % 2 = 0")
    )
    held_out = collect_ordered_by_id(
        scores_df.join(labels_df, "doc_id").filter("NOT in_target"), "quality", "score"
    )
    bad_scores, good_scores = (
        [score for quality, score in held_out if quality == label] for label in (0, 1)
    )
    assert (
        mean(
            good_score < bad_score
            for good_score in good_scores
            for bad_score in bad_scores
        )
        > 0.75
    )
