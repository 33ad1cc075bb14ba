"""Train the lead and churn models and score new weeks, using only stored tables."""

from __future__ import annotations

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtrail.errors import NotFoundError
from dealtrail.functions.frames import union_by_name
from dealtrail.functions.times import timestamp_literal
from dealtrail.learning.scoring import CHURN_SCORER, LEAD_SCORER, Scorer
from dealtrail.plans import catalog
from dealtrail.sources.scratch import materialize, scratch_scope
from dealtrail.sources.specs import TableSpec
from dealtrail.sources.tables import Warehouse


class _ScoringConfig(NamedTuple):
    """A model's scorer, feature and label tables, and row eligibility filter."""

    scorer: Scorer
    features: TableSpec
    outcomes: TableSpec
    eligible: str

    def rows(self, warehouse: Warehouse, since: date | None = None) -> DataFrame:
        features = warehouse.built(self.features).read(since)
        outcomes = warehouse.built(self.outcomes).read(since)
        return features.join(outcomes, list(self.features.key)).filter(self.eligible)


SCORING_CONFIGS = {
    "lead": _ScoringConfig(
        LEAD_SCORER, catalog.PERSON_FEATURES, catalog.LEAD_OUTCOMES, "NOT already_mql"
    ),
    "churn": _ScoringConfig(
        CHURN_SCORER,
        catalog.ACCOUNT_SIGNALS,
        catalog.ACCOUNT_OUTCOMES,
        "total_touchpoint_count_30d > 0",
    ),
}
# Build selectors for the tables that training and scoring read.
SCORING_INPUTS = tuple(
    spec.name
    for config in SCORING_CONFIGS.values()
    for spec in (config.features, config.outcomes)
)


def train_models(warehouse: Warehouse, until: date) -> None:
    """Train and save both models using rows with mature labels dated up to ``until``."""
    for config in SCORING_CONFIGS.values():
        mature_df = config.rows(warehouse).filter(
            F.col("is_mature") & (F.col("as_of_date") <= until)
        )
        # Training makes several passes over the data, so materialize it to avoid repeating the join.
        with scratch_scope(warehouse.spark):
            training_df = materialize(
                mature_df.drop(config.features.key[0]), "examples"
            )
            config.scorer.train(training_df, warehouse, until)


def score_new_weeks(
    warehouse: Warehouse, run_time: datetime, since: date | None = None
) -> None:
    """Append scores for all unscored feature dates up to the run date in a single commit.

    Scoring starts at ``since``, which defaults to the first date beyond the model's training
    label window. Earlier dates are rejected.
    """
    table = warehouse.table(catalog.SCORES)
    scores = []
    progress = {}
    for name, config in SCORING_CONFIGS.items():
        start_date = since or config.scorer.first_unseen_date(warehouse)
        scored_dates = table.progress().get(name, "").split()
        pending_dates = [
            day
            for day in warehouse.built(config.features).partitions()
            if start_date <= date.fromisoformat(day) <= run_time.date()
            and day not in scored_dates
        ]
        if not pending_dates:
            continue
        if pending_dates[-1] not in warehouse.built(config.outcomes).partitions():
            raise NotFoundError(
                f"{config.outcomes.name} lacks {pending_dates[-1]}; build it with the features"
            )
        df = config.rows(warehouse, date.fromisoformat(pending_dates[0]))
        scored_df = config.scorer.score(
            df.filter(F.col("as_of_date").isin(pending_dates)), warehouse, start_date
        )
        scores.append(
            scored_df.select(
                F.lit(name).alias("model_name"),
                F.col(config.features.key[0]).alias("entity_id"),
                "as_of_date",
                F.col(config.scorer.output).alias("score"),
                F.lit(config.scorer.trained_through(warehouse)).alias(
                    "trained_through"
                ),
                timestamp_literal(run_time).alias("scored_at"),
            )
        )
        progress[name] = " ".join(scored_dates + pending_dates)
    if scores:
        table.append(union_by_name(scores), progress)
