"""Markov chain attribution based on removal effect: the share of wins lost without a channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtrail.functions.aggregates import safe_divide, sum_or_zero
from dealtrail.functions.frames import union_by_name
from dealtrail.functions.running import running_max, with_running_aggregates
from dealtrail.learning.passage import (
    MAX_BROADCAST_TRANSITIONS,
    LOST,
    START,
    WON,
    wins_through,
)
from dealtrail.operators.lookback import roll_up_touches
from dealtrail.operators.touches import TOUCH_ORDER
from dealtrail.sources.scratch import materialize

MIN_REMOVAL_EFFECT = 1e-9


def _build_journey_transitions(
    touches_df: DataFrame, windows_df: DataFrame
) -> DataFrame:
    """Aggregate each closed deal's touches by previous channel and current channel.

    A deal's journey is a contiguous range of its account's timeline, so each touch's predecessor
    is computed once on that timeline and is incorrect only for a journey's first touch.
    """
    timeline_df = touches_df.filter("account_id IS NOT NULL").select(
        "account_id", *TOUCH_ORDER, "channel_id"
    )
    previous_touch_agg = {"previous": running_max(F.struct(*TOUCH_ORDER, "channel_id"))}
    lagged_df = with_running_aggregates(
        timeline_df, ["account_id"], TOUCH_ORDER, previous_touch_agg
    ).selectExpr(
        *timeline_df.columns, f"coalesce(previous.channel_id, '{START}') AS came_from"
    )
    transition_cols = ["came_from", "channel_id"]
    transitions_df = roll_up_touches(
        materialize(lagged_df, "linked"),
        windows_df.filter("is_closed"),
        transition_cols,
    )
    return materialize(transitions_df, "journey-steps")


def _count_transitions(transitions_df: DataFrame, journeys_df: DataFrame) -> DataFrame:
    """Count transitions from each channel ``i`` to a channel or outcome ``j``, as ``taken``."""
    touch_counts_df = transitions_df.selectExpr(
        "came_from AS i", "channel_id AS j", "touch_count AS taken"
    )
    endpoint_adjustments_df = journeys_df.selectExpr(f"""stack(2,
              opening.came_from, opening.channel_id, -1L,
              closing, if(is_won, '{WON}', '{LOST}'), 1L) AS (i, j, taken)""")
    counts_df = (
        union_by_name([touch_counts_df, endpoint_adjustments_df])
        .groupBy("i", "j")
        .agg(F.sum("taken").alias("taken"))
    )
    return materialize(counts_df.filter("taken > 0"), "step-counts")


def attribute_markov(
    touches_df: DataFrame,
    windows_df: DataFrame,
    broadcast_threshold: int = MAX_BROADCAST_TRANSITIONS,
) -> DataFrame:
    """Attribute won revenue to channels by their removal effect in a first-order Markov chain.

    Removing a channel loses exactly the wins that pass through it, which ``wins_through`` counts.
    """
    transitions_df = _build_journey_transitions(touches_df, windows_df)
    journeys_df = transitions_df.groupBy("opportunity_id", "deal_amount", "is_won").agg(
        F.min_by(F.struct("came_from", "channel_id"), "first_touch").alias("opening"),
        F.max_by("channel_id", "last_touch").alias("closing"),
    )
    channels_df = transitions_df.groupBy("channel_id").agg(
        F.count_distinct("opportunity_id").alias("deal_count")
    )
    won_count, won_amount = (
        journeys_df.filter("is_won")
        .agg(F.count("*"), sum_or_zero("deal_amount"))
        .first()
    )

    channel_wins_df = wins_through(
        _count_transitions(transitions_df, journeys_df), broadcast_threshold
    )
    effect = safe_divide("wins", F.lit(won_count))
    effects_df = materialize(
        channels_df.join(channel_wins_df, "channel_id", "left").select(
            *channels_df.columns,
            F.when(effect >= MIN_REMOVAL_EFFECT, effect)
            .otherwise(0.0)
            .alias("removal_effect"),
        ),
        "removal-effects",
    )
    (total_effect,) = effects_df.agg(sum_or_zero("removal_effect")).first()
    credit_share = F.zeroifnull(safe_divide("removal_effect", F.lit(total_effect)))
    return effects_df.withColumns(
        {
            "credit_share": credit_share,
            "credited_amount": credit_share * float(won_amount),
        }
    )
