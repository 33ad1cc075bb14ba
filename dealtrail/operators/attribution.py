"""Rule-based attribution models that split each deal's amount across the touches in its window.

A touch's weight depends on deal-level aggregates, which are computed first and attached to the deal
row. The much larger set of touch-deal pairs can then be weighted straight from the join, without
ever being grouped by deal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtrail.functions.frames import union_by_name
from dealtrail.functions.joins import skew_join
from dealtrail.operators.channels import with_channel_labels
from dealtrail.operators.lookback import (
    roll_up_touches,
    roll_up_touches_by_day,
    join_touches_colocated_by_deal,
    join_touches_to_windows,
    join_touches_with_rollups,
    with_credit,
)
from dealtrail.operators.touches import TOUCH_ORDER
from dealtrail.sources.scratch import materialize

# The position-based model gives this share to each of the first and last touches.
ENDPOINT_SHARE = 0.4
HALF_LIFE_DAYS = 7

_TOUCH_DETAIL_COLUMNS = ("person_id", "campaign_key", "channel_id")
_ENDPOINT_TOUCHES = ("first_touch", "last_touch")
_ATTRIBUTION_COLUMNS = (
    "attribution_model",
    "attribution_weight",
    "attributed_revenue_amount",
)
CREDIT_COLUMNS = (
    "touchpoint_key",
    "opportunity_id",
    *_TOUCH_DETAIL_COLUMNS,
    "touchpoint_at",
    *_ATTRIBUTION_COLUMNS,
)


def decay(half_life_days: float = HALF_LIFE_DAYS) -> Column:
    """Return a touch's raw time-decay weight, which halves for every half-life before the deal."""
    return F.pow(F.lit(2.0), -F.col("days_to_opportunity") / half_life_days)


def u_shaped_weight(
    touches: Column,
    endpoint_count: Column,
    deal_touch_count: Column,
    end_share: float = ENDPOINT_SHARE,
) -> Column:
    """Return the position-based weight of ``touches``, ``endpoint_count`` of them first or last."""
    middle_weight = (
        round(1 - 2 * end_share, 12)
        * (touches - endpoint_count)
        / (deal_touch_count - 2)
    )
    return F.when(deal_touch_count <= 2, touches / deal_touch_count).otherwise(
        end_share * endpoint_count + middle_weight
    )


def _with_model_credit(pairs: DataFrame, model: str, weight: Column) -> DataFrame:
    return with_credit(pairs.withColumn("attribution_model", F.lit(model)), weight)


def _with_linear_credit(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "*",
        "'linear' AS attribution_model",
        "1 / touch_count AS attribution_weight",
        "CAST(deal_amount AS double) / touch_count AS attributed_revenue_amount",
    )


def attribute_linear(
    touches: DataFrame, windows: DataFrame, channel_labels: DataFrame
) -> DataFrame:
    """Build the attribution mart: equal credit for every touch, with touch and deal details."""
    pairs = join_touches_colocated_by_deal(
        with_channel_labels(touches, channel_labels), windows
    )
    return _with_linear_credit(pairs).select(
        "touchpoint_key",
        "opportunity_id",
        *_TOUCH_DETAIL_COLUMNS,
        "channel_name",
        "touchpoint_at",
        "touchpoint_type",
        *_ATTRIBUTION_COLUMNS,
        "deal_amount",
        "opportunity_stage",
        "is_won",
        "is_closed",
        "days_to_opportunity",
    )


def _attribute_single_touch(
    touches: DataFrame, windows: DataFrame, endpoint: str
) -> DataFrame:
    rollups = roll_up_touches(touches, windows, details=_TOUCH_DETAIL_COLUMNS)
    credited_touches = rollups.select("opportunity_id", "deal_amount", f"{endpoint}.*")
    return _with_model_credit(credited_touches, endpoint, F.lit(1.0)).select(
        *CREDIT_COLUMNS
    )


def attribute_first_touch(touches: DataFrame, windows: DataFrame) -> DataFrame:
    """Attribute the full amount to the earliest touch in each deal's window."""
    return _attribute_single_touch(touches, windows, "first_touch")


def attribute_last_touch(touches: DataFrame, windows: DataFrame) -> DataFrame:
    """Attribute the full amount to the latest touch in each deal's window."""
    return _attribute_single_touch(touches, windows, "last_touch")


def attribute_u_shaped(
    touches: DataFrame, windows: DataFrame, end_share: float = ENDPOINT_SHARE
) -> DataFrame:
    """Give the first and last touch ``end_share`` each; middle touches split the rest evenly."""
    pairs = join_touches_with_rollups(touches, windows)
    is_endpoint = F.expr(
        "touchpoint_key IN (first_touch.touchpoint_key, last_touch.touchpoint_key)"
    )
    weight = u_shaped_weight(
        F.lit(1), is_endpoint.cast("int"), F.col("touch_count"), end_share
    )
    return _with_model_credit(pairs, "u_shaped", weight).select(*CREDIT_COLUMNS)


def attribute_time_decay(
    touches: DataFrame, windows: DataFrame, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Attribute with weights that halve for every ``half_life_days`` between touch and deal."""
    raw_weight = decay(half_life_days)
    deal_decay = F.sum(raw_weight * F.col("touch_count")).alias("deal_decay")
    totals = (
        roll_up_touches_by_day(touches, windows)
        .groupBy(*windows.columns)
        .agg(deal_decay)
    )
    pairs = join_touches_to_windows(touches, totals)
    return _with_model_credit(
        pairs, "time_decay", raw_weight / F.col("deal_decay")
    ).select(*CREDIT_COLUMNS)


def attribute_shapley(touches: DataFrame, windows: DataFrame) -> DataFrame:
    """Compute Shapley credit, valuing a channel coalition by the deals that used no other channel.

    In this game the Shapley value has a closed form: each deal is split equally across its distinct
    channels. A channel's share is then split equally across its touches.
    """
    per_channel = roll_up_touches(touches, windows, ["channel_id"])
    per_deal = per_channel.groupBy("opportunity_id").agg(
        F.count("*").alias("deal_channels")
    )
    totals = skew_join(
        per_channel.drop(*_ENDPOINT_TOUCHES), per_deal, "opportunity_id", "inner"
    )
    pairs = join_touches_to_windows(touches, totals, also_on=["channel_id"])
    weight = F.expr("1 / (deal_channels * touch_count)")
    return _with_model_credit(pairs, "shapley", weight).select(*CREDIT_COLUMNS)


def attribute_to_historical_accounts(
    touches: DataFrame, windows: DataFrame
) -> DataFrame:
    """Compute linear credit for touches enriched by ``history.with_point_in_time_account``."""
    projected = touches.select("account_id", "person_id", *TOUCH_ORDER, "has_moved")
    account_touches = materialize(projected.filter("account_id IS NOT NULL"), "placed")
    return _with_linear_credit(
        join_touches_with_rollups(account_touches, windows)
    ).select(
        "touchpoint_key",
        "opportunity_id",
        "person_id",
        "account_id",
        "touchpoint_at",
        "has_moved",
        "attribution_weight",
        "attributed_revenue_amount",
    )


def attribute_all_models(touches: DataFrame, windows: DataFrame) -> DataFrame:
    """Union the results of all six models, identified by ``attribution_model``."""
    linear = _with_linear_credit(join_touches_with_rollups(touches, windows))
    other_models = (
        attribute_first_touch,
        attribute_last_touch,
        attribute_u_shaped,
        attribute_time_decay,
        attribute_shapley,
    )
    return union_by_name(
        [
            linear.select(*CREDIT_COLUMNS),
            *(model(touches, windows) for model in other_models),
        ]
    )
