"""Logistic regression estimates of each channel's effect on the odds of winning a deal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtrail.functions.frames import create_literal_df
from dealtrail.learning.scoring import INTERCEPT

L2_PENALTY = 0.005
_MAX_NEWTON_ITERATIONS = 100


def fit_channel_weights(
    journeys_df: DataFrame, l2_penalty: float = L2_PENALTY
) -> DataFrame:
    """Fit an L2-regularized logistic regression on the ``deal_journeys`` of closed deals.

    The fit depends only on the deal and win counts for each channel combination. Spark aggregates
    these, so eight channels give at most 255 rows to collect, regardless of the number of deals.
    The coefficients are null unless both won and lost deals are present.
    """
    combinations_df = (
        journeys_df.filter("is_closed")
        .groupBy(F.sort_array("channels").alias("channels"))
        .agg(F.count("*").alias("deals"), F.count_if("is_won").alias("won"))
    )
    combinations = sorted(combinations_df.collect())
    channels = sorted({channel for row in combinations for channel in row.channels})
    features = np.array(
        [
            [True, *(channel in row.channels for channel in channels)]
            for row in combinations
        ],
        dtype=int,
    ).reshape(len(combinations), len(channels) + 1)
    deal_counts, won_counts = (
        np.array([row[name] for row in combinations], dtype=int)
        for name in ("deals", "won")
    )
    coefficients = [None] * features.shape[1]
    if 0 < won_counts.sum() < deal_counts.sum():
        coefficients = _fit_logistic_regression(
            features, deal_counts, won_counts, l2_penalty
        ).tolist()
    term_counts = (deal_counts @ features).tolist(), (won_counts @ features).tolist()
    return create_literal_df(
        journeys_df.sparkSession,
        zip([INTERCEPT, *channels], *term_counts, coefficients),
        "term string, deal_count bigint, won_count bigint, coefficient double",
    )


def _fit_logistic_regression(
    features: np.ndarray,
    deal_counts: np.ndarray,
    won_counts: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Minimize mean log loss plus ``l2_penalty`` times the sum of squared weights.

    Uses damped Newton steps. The first weight is the intercept and is not regularized.
    """
    penalty_matrix = (
        2
        * l2_penalty
        * deal_counts.sum()
        * np.diag([0] + [1] * (features.shape[1] - 1))
    )
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_ITERATIONS):
        win_prob = 1 / (1 + np.exp(-features @ weights))
        gradient = (
            features.T @ (deal_counts * win_prob - won_counts)
            + penalty_matrix @ weights
        )
        hessian = (
            features.T * (deal_counts * win_prob * (1 - win_prob))
        ) @ features + penalty_matrix
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
    return weights
