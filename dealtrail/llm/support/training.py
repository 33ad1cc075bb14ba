"""Train a likelihood-ratio classifier on a bounded sample and calibrate it on held-out folds."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import inf
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtrail.llm.support.batches import add_columns, map_batches
from dealtrail.llm.support.byte_models import NgramLevel, LikelihoodRatio
from dealtrail.sources.scratch import materialize, scratch_scope

NUM_FOLDS = 4
MAX_NEWTON_ITERATIONS = 50
# The score transform is roughly linear up to this many standard deviations of the negative class.
LINEAR_DEVIATIONS = 3


class ClassifierMethod(Protocol):
    """A classifier's strategy for n-gram extraction, smoothing and scoring."""

    def ngrams(self, texts: pa.Array) -> np.ndarray:
        """Return every n-gram occurrence in the texts."""

    def smooth(self, grams: np.ndarray, counts: np.ndarray) -> Iterator[NgramLevel]:
        """Yield smoothed levels from sorted n-grams and their negative and positive class counts."""

    def evidence(self, model: LikelihoodRatio, texts: pa.Array) -> np.ndarray:
        """Return each text's raw score: its length-normalised log-likelihood ratio."""


@dataclass(frozen=True)
class SampleLimit:
    """Per-class limits on the number of distinct training texts and their total size in bytes.

    A model has at most one n-gram of each order per byte or text, so this also bounds model size.
    """

    texts: int = 50_000
    text_bytes: int = 8_000_000


@dataclass(frozen=True)
class Calibration:
    """Positive-class log-odds as a linear function of the arcsinh-transformed score.

    The transform is logarithmic for scores more than ``scale`` from ``centre``. Without it,
    outliers would flatten the slope and cause clear but less extreme examples to be missed.
    """

    centre: float = 0.0
    scale: float = 1.0
    slope: float = 0.0
    intercept: float = -inf

    def compress(self, scores: np.ndarray) -> np.ndarray:
        """Centre and scale the scores, then apply the monotonic arcsinh transform."""
        return np.arcsinh((scores - self.centre) / self.scale)

    def chance(self, scores: np.ndarray) -> np.ndarray:
        """Convert raw scores to positive-class probabilities."""
        return _sigmoid(self.slope * self.compress(scores) + self.intercept)


@dataclass(frozen=True)
class Classifier:
    """A pair of n-gram models and the calibration that converts their scores to probabilities."""

    method: ClassifierMethod
    model: LikelihoodRatio
    calibration: Calibration

    def apply(
        self, rows: DataFrame, text: Column | str, score_col: str, probability_col: str
    ) -> DataFrame:
        """Add columns with the raw score and positive-class probability of ``text``."""
        classifier_bc = rows.sparkSession.sparkContext.broadcast(self)
        columns = f"{score_col} double, {probability_col} double"
        return add_columns(
            rows, lambda texts: classifier_bc.value.judge(texts), columns, text
        )

    def judge(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the raw scores and calibrated probabilities for a batch of texts."""
        scores = self.method.evidence(self.model, texts)
        return [scores, self.calibration.chance(scores)]


def compute_text_sizes(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``text_hash`` and ``text_bytes``, which allow sampling without shuffling the text."""
    text = F.coalesce("text", F.lit(""))
    return rows.select(
        F.xxhash64(text).alias("text_hash"),
        F.octet_length(text).alias("text_bytes"),
        *extra_cols,
    )


def fit(
    method: ClassifierMethod, texts: DataFrame, labelled: DataFrame, bound: SampleLimit
) -> Classifier:
    """Train and calibrate a classifier on a sample of ``texts``.

    ``labelled`` holds the output of ``compute_text_sizes`` and a boolean ``label``. Texts are
    deduplicated per label and null labels are dropped. If either class is empty, every predicted
    probability is 0.
    """
    spark = texts.sparkSession
    with scratch_scope(spark):
        labelled = (
            labelled.select("text_hash", "text_bytes", "label").dropna().distinct()
        )
        labelled = materialize(labelled, "labelled")
        sizes = Counter(dict(labelled.groupBy("label").count().collect()))
        sample = materialize(_draw(texts, labelled, sizes, bound), "sample")
        batch_counts = map_batches(
            sample, partial(_count, method), "gram long, part int, n long"
        )
        sum_exprs = (
            F.expr(f"float(sum(if(part = {part}, n, 0)))")
            for part in range(2 * NUM_FOLDS)
        )
        counts = batch_counts.groupBy("gram").agg(*sum_exprs).toArrow()
        fold_models = [
            _build_model(method, counts, without_fold=fold) for fold in range(NUM_FOLDS)
        ]
        models_bc = spark.sparkContext.broadcast(fold_models)
        score_batch = partial(_score_out_of_fold, method, models_bc)
        held_out = map_batches(
            sample, score_batch, "evidence double, label boolean"
        ).toArrow()
        models_bc.destroy()
    return Classifier(method, _build_model(method, counts), _calibrate(held_out, sizes))


def _draw(
    texts: DataFrame, labelled: DataFrame, sizes: Counter, bound: SampleLimit
) -> DataFrame:
    """Sample each class's lowest-hash texts within ``bound``; ``part`` is 2 * fold + label."""

    def sample_class(label: bool) -> pa.Table:
        eligible = labelled.filter(
            f"label = {label} AND text_bytes <= {bound.text_bytes}"
        )
        # Hashes are uniform, so sort only a range expected to hold several times the sample size.
        max_hash = (
            min(2**64 * 4 * (bound.texts + 10) // (sizes[label] + 1), 2**64 - 1) - 2**63
        )
        candidates = eligible.filter(F.col("text_hash") <= max_hash).orderBy(
            "text_hash"
        )
        sample = candidates.limit(bound.texts).toArrow()
        return sample.filter(
            np.cumsum(sample["text_bytes"].to_numpy()) <= bound.text_bytes
        )

    sampled_keys = texts.sparkSession.createDataFrame(
        pa.concat_tables(map(sample_class, (False, True)))
    )
    sampled_texts = compute_text_sizes(texts, "text").join(
        F.broadcast(sampled_keys), "text_hash"
    )
    return sampled_texts.dropDuplicates(["text_hash", "label"]).selectExpr(
        "text", f"int(2 * pmod(text_hash, {NUM_FOLDS}) + int(label)) AS part"
    )


def _split_by_fold_and_label(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.Array]]:
    parts = batch["part"].to_numpy()
    return ((part, batch["text"].filter(parts == part)) for part in np.unique(parts))


def _count(method: ClassifierMethod, batch: pa.RecordBatch) -> Iterator[list]:
    for part, texts in _split_by_fold_and_label(batch):
        grams, counts = np.unique(method.ngrams(texts), return_counts=True)
        yield [grams.view(np.int64), np.full(len(grams), part), counts]


def _score_out_of_fold(
    method: ClassifierMethod, models: Broadcast, batch: pa.RecordBatch
) -> Iterator[list]:
    for part, texts in _split_by_fold_and_label(batch):
        yield [
            method.evidence(models.value[part // 2], texts),
            np.full(len(texts), part % 2 == 1),
        ]


def _build_model(
    method: ClassifierMethod, counts: pa.Table, without_fold: int = -1
) -> LikelihoodRatio:
    """Build the model pair from an n-gram table with one count column per fold and label."""
    grams = counts["gram"].to_numpy().view(np.uint64)
    class_counts = np.zeros((len(counts), 2), "f4")
    for part, column in enumerate(counts.columns[1:]):
        if part // 2 != without_fold:
            class_counts[:, part % 2] += column.to_numpy()
    sort_indices = np.argsort(grams)
    sort_indices = sort_indices[class_counts.any(axis=1)[sort_indices]]
    return LikelihoodRatio(
        method.smooth(grams[sort_indices], class_counts[sort_indices])
    )


def _calibrate(held_out: pa.Table, class_sizes: Counter) -> Calibration:
    """Fit Platt scaling, reweighting each class to its proportion of all labelled texts."""
    held_out = held_out.sort_by([("evidence", "ascending"), ("label", "ascending")])
    scores = held_out["evidence"].to_numpy()
    labels = held_out["label"].to_numpy().astype(int)
    sample_sizes = np.bincount(labels, minlength=2)
    if not sample_sizes.all():
        return Calibration()
    negatives = scores[labels == 0]
    spread = negatives.std() if np.ptp(negatives) else np.ptp(scores) or 1.0
    calibration = Calibration(
        float(negatives.mean()), float(LINEAR_DEVIATIONS * spread)
    )
    sizes = np.array([class_sizes[False], class_sizes[True]])
    weights = (sizes / sizes.sum() / sample_sizes)[labels]
    targets = np.array([1 / (sample_sizes[0] + 2), 1 - 1 / (sample_sizes[1] + 2)])[
        labels
    ]
    features, coefs = np.column_stack(
        (calibration.compress(scores), np.ones(len(labels)))
    ), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    for _ in range(MAX_NEWTON_ITERATIONS):
        probs = _sigmoid(features @ coefs)
        hessian = features.T * (weights * probs * (1 - probs)) @ features
        step = np.linalg.lstsq(hessian, features.T @ (weights * (probs - targets)))[0]
        if np.allclose(step, 0, atol=1e-6):
            break
        coefs = min((coefs - step / 2**halvings for halvings in range(8)), key=loss)
    return replace(calibration, slope=float(coefs[0]), intercept=float(coefs[1]))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
