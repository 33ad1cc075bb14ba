"""Attribution reports that aggregate credit by channel and by deal.

Reports are built from touch rollups rather than individual touch-deal pairs. Window functions
partitioned by deal or model see at most one row for each of the eight channel names. Channel-level
reports require touches with a ``channel_name`` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealtrail.functions.aggregates import safe_divide, sum_or_zero
from dealtrail.functions.frames import union_by_name
from dealtrail.functions.joins import skew_join
from dealtrail.functions.running import total, with_running_aggregates
from dealtrail.operators.attribution import decay, u_shaped_weight
from dealtrail.operators.lookback import (
    rollup_aggregates,
    roll_up_touches,
    filter_credited_touches,
    roll_up_touches_by_day,
    deal_windows,
    compute_linear_shares,
    with_credit,
)

SENSITIVITY_LOOKBACK_DAYS = (30, 90, 180, 365)
PERCENTILES = (50, 90, 99)
RECONCILIATION_TOLERANCE = 0.02


def sum_credit_where(condition: str) -> Column:
    """Sum attributed revenue over rows matching a SQL condition. Null flags never match."""
    return sum_or_zero(F.expr(f"if({condition}, attributed_revenue_amount, NULL)"))


def _channel_aggregates() -> list[Column]:
    return [
        F.sum("touch_count").alias("credit_rows"),
        F.count("*").alias("deal_count"),
        F.sum("attribution_weight").alias("deal_equivalents"),
        sum_or_zero("attributed_revenue_amount").alias("credited_amount"),
    ]


def deal_channel_credit(touches: DataFrame, windows: DataFrame) -> DataFrame:
    """Compute linear credit per deal and channel."""
    return compute_linear_shares(touches, windows, "channel_name").select(
        "opportunity_id",
        "channel_name",
        "touch_count",
        "attribution_weight",
        "attributed_revenue_amount",
    )


def channel_credit(touches: DataFrame, windows: DataFrame) -> DataFrame:
    """Compute linear credit per channel, broken down by won, open and lost deals."""
    channel_totals = (
        compute_linear_shares(touches, windows, "channel_name")
        .groupBy("channel_name")
        .agg(
            *_channel_aggregates(),
            sum_credit_where("is_won").alias("won_amount"),
            sum_credit_where("NOT is_closed").alias("open_amount"),
            sum_credit_where("is_closed AND NOT is_won").alias("lost_amount"),
        )
    )
    touch_counts = (
        filter_credited_touches(touches, windows).groupBy("channel_name").count()
    )
    return channel_totals.join(touch_counts, "channel_name", "left").selectExpr(
        "channel_name",
        "credit_rows",
        "count AS touch_count",
        "deal_count",
        "deal_equivalents",
        "credited_amount",
        "won_amount",
        "open_amount",
        "lost_amount",
    )


def lookback_sensitivity(
    touches: DataFrame,
    deals: DataFrame,
    lookbacks: Sequence[int] = SENSITIVITY_LOOKBACK_DAYS,
) -> DataFrame:
    """Compute linear credit per channel for several lookbacks, in one pass over the touches."""
    windows = union_by_name(
        deal_windows(deals, days).withColumn("lookback_days", F.lit(days))
        for days in sorted(set(lookbacks))
    )
    shares = compute_linear_shares(touches, windows, "channel_name")
    return shares.groupBy("lookback_days", "channel_name").agg(*_channel_aggregates())


def compare_models(touches: DataFrame, windows: DataFrame) -> DataFrame:
    """Compute credit per channel under each of the six rule-based models, in one pass."""
    touch_count = F.col("touch_count")
    by_deal = Window.partitionBy("opportunity_id")
    channel_rollups = roll_up_touches(touches, windows, ["channel_id", "channel_name"])
    decay_weights = roll_up_touches_by_day(touches, windows, ["channel_name"]).select(
        *windows.columns, "channel_name", (decay() * touch_count).alias("decay")
    )
    per_channel = (
        union_by_name([channel_rollups, decay_weights])
        .groupBy("opportunity_id", "deal_amount", "is_won", "channel_name")
        .agg(
            *rollup_aggregates(),
            F.sum("decay").alias("decay"),
            F.count("channel_id").alias("ids"),
        )
    )
    has_first = (F.col("first_touch") == F.min("first_touch").over(by_deal)).cast(
        "double"
    )
    has_last = (F.col("last_touch") == F.max("last_touch").over(by_deal)).cast("double")
    weights = {
        "linear": touch_count / F.sum(touch_count).over(by_deal),
        "first_touch": has_first,
        "last_touch": has_last,
        "u_shaped": u_shaped_weight(
            touch_count, has_first + has_last, F.sum(touch_count).over(by_deal)
        ),
        "time_decay": F.col("decay") / F.sum("decay").over(by_deal),
        "shapley": F.col("ids") / F.sum("ids").over(by_deal),
    }
    id_columns = ["channel_name", "deal_amount", "is_won"]
    model_weights = per_channel.select(
        *id_columns, *(weight.alias(model) for model, weight in weights.items())
    ).unpivot(id_columns, list(weights), "attribution_model", "weight")
    totals = (
        with_credit(model_weights, F.col("weight"))
        .groupBy("attribution_model", "channel_name")
        .agg(
            F.sum("attribution_weight").alias("deal_equivalents"),
            sum_or_zero("attributed_revenue_amount").alias("credited_amount"),
            sum_credit_where("is_won").alias("won_amount"),
        )
    )
    # A model's total is a sum of full deal amounts, so rounding to cents only removes float error.
    model_total = F.round(
        F.sum("credited_amount").over(Window.partitionBy("attribution_model")), 2
    )
    return totals.withColumn(
        "credit_share", safe_divide("credited_amount", model_total)
    )


def deal_journeys(touches: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each credited deal's ``touch_count`` and its ``channels``, ordered by first touch.

    The collected list is bounded, as there are only eight channel names.
    """
    deal_columns = ("opportunity_id", "deal_amount", "is_closed", "is_won")
    ordered_channels = F.sort_array(
        F.collect_list(F.struct("first_touch", "channel_name"))
    )
    return (
        roll_up_touches(touches, windows, ["channel_name"])
        .groupBy(*deal_columns)
        .agg(
            ordered_channels["channel_name"].alias("channels"),
            F.sum("touch_count").alias("touch_count"),
        )
    )


def channel_paths(journeys: DataFrame) -> DataFrame:
    """Compute deal counts and the win rate for each channel path."""
    closed_count = F.count_if("is_closed")
    won_count = F.count_if(F.expr("is_closed AND is_won"))
    return journeys.groupBy(
        F.array_join("channels", " > ").alias("channel_path"),
        F.size("channels").cast("bigint").alias("channel_count"),
    ).agg(
        F.count("*").alias("deal_count"),
        closed_count.alias("closed_count"),
        won_count.alias("won_count"),
        safe_divide(won_count, closed_count).alias("win_rate"),
        sum_or_zero("deal_amount").alias("total_amount"),
        F.avg("touch_count").alias("avg_touches"),
    )


def days_to_deal_percentiles(
    touches: DataFrame, windows: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute percentiles of days from touch to deal, per channel and across ``all`` channels.

    The lookback bounds the number of distinct day counts, so a histogram is both exact and smaller
    than a quantile sketch.
    """
    histogram = (
        roll_up_touches_by_day(touches, windows, ["channel_name"])
        .withColumn("channel_name", F.explode(F.array("channel_name", F.lit("all"))))
        .groupBy("channel_name", F.col("days_to_opportunity").alias("days"))
        .agg(F.sum("touch_count").alias("pairs"))
    )
    by_channel = Window.partitionBy("channel_name")
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("pairs").over(by_channel.orderBy("days")),
            "in_all": F.sum("pairs").over(by_channel),
        }
    )
    return cumulative.groupBy("channel_name").agg(
        F.sum("pairs").alias("credit_rows"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
        *(
            F.expr(
                f"min(if(100 * up_to >= {percentile} * in_all, days, NULL)) AS p{percentile}_days"
            )
            for percentile in percentiles
        ),
    )


def attribution_coverage(
    touches: DataFrame, windows: DataFrame, deals: DataFrame, persons: DataFrame
) -> DataFrame:
    """Count account touches before, in and after each deal's window, and report if it is credited.

    Both boundaries of each window are unioned into the account's touch timeline, where a running
    count gives the number of touches before each boundary.
    """
    touch_events = touches.filter("account_id IS NOT NULL").selectExpr(
        "account_id", "touchpoint_at AS time", "1 AS touches", "touchpoint_key"
    )
    boundaries = windows.selectExpr(
        "account_id",
        "opportunity_id",
        "0 AS touches",
        "explode(array(opens_at, created_at)) AS time",
    )
    order_by = ["time", "touches", "touchpoint_key"]
    aggregates = {"before": total("touches")}
    running_counts = with_running_aggregates(
        union_by_name([touch_events, boundaries]), ["account_id"], order_by, aggregates
    )
    boundary_counts = (
        running_counts.filter("touches = 0")
        .groupBy("opportunity_id")
        .agg(
            F.min("before").alias("before_opening"),
            F.max("before").alias("before_creation"),
        )
    )
    current_persons = persons.filter("is_current").selectExpr(
        "account_id", "1 AS persons"
    )
    account_totals = (
        union_by_name([touch_events, current_persons])
        .groupBy("account_id")
        .agg(
            F.sum("persons").alias("person_count"),
            F.sum("touches").alias("account_touches"),
        )
    )
    joined = skew_join(
        deals.join(boundary_counts, "opportunity_id", "left"),
        account_totals,
        "account_id",
    )
    count_columns = [
        "before_opening",
        "before_creation",
        "person_count",
        "account_touches",
    ]
    return joined.fillna(0, count_columns).selectExpr(
        "opportunity_id",
        "deal_amount",
        "person_count",
        "before_creation - before_opening AS eligible_touches",
        "before_opening AS too_old_touches",
        "account_touches - before_creation AS later_touches",
        """CASE WHEN before_creation > before_opening THEN 'credited'
                WHEN account_id IS NULL THEN 'no_account'
                WHEN person_count = 0 THEN 'no_persons'
                WHEN account_touches = 0 THEN 'no_touches'
                ELSE 'outside_window' END AS outcome""",
    )


def reconcile_channel_credit(
    old: DataFrame, new: DataFrame, tolerance: float = RECONCILIATION_TOLERANCE
) -> DataFrame:
    """Compare channel totals between two versions of ``deal_channel_credit``."""
    versions = union_by_name(
        credit.selectExpr(
            "channel_name",
            f"touch_count AS {version}_rows",
            f"attributed_revenue_amount AS {version}_amount",
        )
        for version, credit in {"old": old, "new": new}.items()
    )
    measures = ("old_rows", "new_rows", "old_amount", "new_amount")
    totals = versions.groupBy("channel_name").agg(
        *(sum_or_zero(m).alias(m) for m in measures)
    )
    abs_diff = F.abs(F.col("new_amount") - F.col("old_amount"))
    return totals.withColumn(
        "within_tolerance", abs_diff <= tolerance * F.abs("old_amount")
    )
