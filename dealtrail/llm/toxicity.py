"""Toxicity classification with two Kneser-Ney language models, one toxic and one non-toxic.

The models use byte-level n-grams within each word, so they generalise to variants of an insult not
seen in training. The highest orders have per-class counts; both back off to the same pooled
continuation counts, so a rare expression unseen in both classes favours neither. Even toxic text
consists mostly of non-toxic words, so its likelihood is a per-word mixture of the two models.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtrail.errors import BadArgument
from dealtrail.functions.joins import skew_join
from dealtrail.llm.support import byte_models, ragged
from dealtrail.llm.support.byte_models import NgramLevel, LikelihoodRatio
from dealtrail.llm.support.training import (
    Classifier,
    SampleLimit,
    fit,
    compute_text_sizes,
)
from dealtrail.llm.support.words import ALPHANUMERIC, TokenizedBatch, split_words

DEFAULT_THRESHOLD = 0.3
# Added to each text's word count so that a single word can't dominate a very short text's score.
NEUTRAL_WORDS = 30


@dataclass(frozen=True)
class KneserNey:
    """Byte n-gram models of the given ``order``, with counts pooled up to ``shared_order``.

    ``discount`` is subtracted from every count. ``toxic_share`` is the mixture weight: the fraction
    of words in a toxic text assumed to come from the toxic model.
    """

    order: int = 8
    shared_order: int = 7
    discount: float = 1.5
    toxic_share: float = 0.003

    def __post_init__(self):
        byte_models.validate_order(self.order)
        if self.discount <= 0 or not 0 < self.toxic_share < 1:
            raise BadArgument(
                "the discount must be positive, and the share between 0 and 1"
            )

    def ngrams(self, texts: pa.Array) -> np.ndarray:
        """Return the byte n-grams of every word in ``texts``."""
        return self._spell(texts, split_words(texts, ALPHANUMERIC), slice(None))[0]

    def smooth(self, ngrams: np.ndarray, counts: np.ndarray) -> Iterator[NgramLevel]:
        """Yield discounted counts for each order, using continuation counts for lower orders."""
        for length in range(self.order, 0, -1):
            backoff_mass = np.minimum(counts, self.discount)
            yield NgramLevel(length, ngrams, counts - backoff_mass, backoff_mass)
            seen = (
                np.sign(counts)
                if length - 1 > self.shared_order
                else np.ones_like(counts)
            )
            ngrams, counts = byte_models.sum_ngram_counts(
                byte_models.ngram_suffixes(ngrams, length - 1), seen
            )

    def evidence(self, model: LikelihoodRatio, texts: pa.Array) -> np.ndarray:
        """Return each text's toxic vs. non-toxic log-likelihood ratio, normalised by word count."""
        words = split_words(texts, ALPHANUMERIC)
        unique_hashes, word_ids = np.unique_inverse(words.hashes)
        unique_indices = np.empty(len(unique_hashes), np.int64)
        unique_indices[word_ids] = np.arange(len(word_ids))
        ngrams, bounds = self._spell(texts, words, unique_indices)
        log_ratios = np.bincount(
            ragged.parent_indices(bounds), model.of(ngrams), len(unique_hashes)
        )
        mixture_log_ratios = np.logaddexp(
            log(1 - self.toxic_share), log(self.toxic_share) + log_ratios
        )
        sums = np.bincount(
            ragged.parent_indices(words.bounds),
            mixture_log_ratios[word_ids],
            len(texts),
        )
        return sums / (np.diff(words.bounds) + NEUTRAL_WORDS)

    def _spell(
        self, texts: pa.Array, words: TokenizedBatch, word_indices: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = ragged.flatten_bytes(pc.ascii_lower(texts))
        starts = (words.starts + offsets[ragged.parent_indices(words.bounds)])[
            word_indices
        ]
        lengths = (words.ends - words.starts)[word_indices]
        word_bytes = data[ragged.ranges(starts, lengths)]
        return byte_models.byte_ngrams(
            word_bytes, ragged.bounds_from_lengths(lengths), self.order
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    method: KneserNey = KneserNey(),
    bound: SampleLimit = SampleLimit(),
) -> Classifier:
    """Train on a sample, capped by ``bound``, of the documents labelled ``toxic`` 1 or 0.

    Rows without an id or label are ignored, duplicates count once, and a text with conflicting
    labels is an example of both classes. If either class has no examples, every score is 0.
    """
    distinct_labels = labels.selectExpr("doc_id", "boolean(toxic) AS label").distinct()
    labelled = skew_join(
        compute_text_sizes(documents, "doc_id"), distinct_labels, "doc_id", "inner"
    )
    return fit(method, documents, labelled, bound)


def score_toxicity(
    documents: DataFrame, model: Classifier, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``log_ratio``, the calibrated ``score``, and ``predicted`` (1 if ``score >= threshold``).

    Scores depend only on the text, so identical texts score the same. A text that is null or has no
    words gets a log ratio of 0 and the corresponding score. Long texts are not truncated, existing
    columns with these three names are overwritten, and empty input returns an empty DataFrame.
    """
    scored = model.apply(documents, "text", "log_ratio", "score")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: Classifier, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    packed = documents.select("text", F.struct("*").alias("row"))
    return (
        score_toxicity(packed, model, threshold).filter("predicted = 0").select("row.*")
    )
