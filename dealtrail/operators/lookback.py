"""Match each deal to its account's touches in the lookback window before the deal was created.

A *window* is a deal's row plus ``opens_at``; it covers ``[opens_at, created_at)``.
``join_touches_to_windows`` returns one row per window and eligible touch, for touch-grain results.
``roll_up_touches`` returns only aggregates, at a cost that stays linear for any account.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealtrail.errors import BadArgument
from dealtrail.functions.frames import union_by_name
from dealtrail.functions.joins import skew_join
from dealtrail.functions.running import (
    RunningAggregate,
    running_max,
    least,
    transform_by_key,
    total,
    with_running_aggregates,
)
from dealtrail.functions.times import to_calendar_date, days_between, add_days
from dealtrail.operators.touches import TOUCH_ORDER
from dealtrail.sources.scratch import materialize

LOOKBACK_DAYS = 180

DEAL_COLUMNS = (
    "opportunity_id",
    "account_id",
    "created_at",
    "deal_amount",
    "opportunity_stage",
    "is_won",
    "is_closed",
)

# Bin size for the range join. Joining on account and period distributes a large account across
# tasks and compares a touch only with windows that overlap its period. Windows are replicated per
# period, which Spark's size estimate doesn't account for, so periods shouldn't be much shorter.
_PERIOD_DAYS = 90
# Up to this many deals per account, aggregating touch-deal pairs is cheaper than sorting touches.
FEW_DEALS = 100

_IN_WINDOW_CONDITION = "touchpoint_at >= opens_at AND touchpoint_at < created_at"


def deal_windows(deals: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Build the lookback window for every deal that has an account, whether won, lost or open."""
    if lookback_days < 0:
        raise BadArgument(
            f"the lookback must not be negative, but is {lookback_days} days"
        )
    opens_at = add_days("created_at", -lookback_days).alias("opens_at")
    return deals.filter("account_id IS NOT NULL").select(*DEAL_COLUMNS, opens_at)


def _join_by_period(
    touches: DataFrame, windows: DataFrame, how: str, also_on: Sequence[str] = ()
) -> DataFrame:
    def to_period(column: str) -> Column:
        return F.floor(F.unix_date(to_calendar_date(column)) / _PERIOD_DAYS)

    window_periods = F.explode(
        F.sequence(to_period("opens_at"), to_period("created_at"))
    )
    return skew_join(
        touches.withColumn("period", to_period("touchpoint_at")),
        windows.withColumn("period", window_periods),
        ["account_id", "period", *also_on],
        how,
        where=_IN_WINDOW_CONDITION,
    ).drop("period")


def _find_skewed_accounts(windows: DataFrame) -> DataFrame | None:
    """Return accounts with over ``FEW_DEALS`` deals and their shard counts, or None if there are none."""
    shard_count = F.ceil(F.count_distinct("opportunity_id") / FEW_DEALS).alias("shards")
    skewed_accounts = (
        windows.groupBy("account_id").agg(shard_count).filter("shards > 1")
    )
    return (
        None
        if skewed_accounts.isEmpty()
        else materialize(skewed_accounts, "busy-accounts")
    )


def _salt_join_inputs(
    rows: DataFrame, windows: DataFrame, skewed_accounts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt each window with a ``shard`` and replicate ``rows`` across all shards of their account.

    Each replica matches only a few deals, so the join output stays proportional to its input.
    """
    all_salts = F.expr("explode(sequence(0L, coalesce(shards, 1) - 1))")
    deal_salt = F.expr("pmod(xxhash64(opportunity_id), coalesce(shards, 1))")
    replicated_rows, salted_windows = (
        skew_join(df, skewed_accounts, "account_id")
        .withColumn("shard", salt)
        .drop("shards")
        for df, salt in ((rows, all_salts), (windows, deal_salt))
    )
    return replicated_rows, salted_windows


def join_touches_to_windows(
    touches: DataFrame, windows: DataFrame, also_on: Sequence[str] = ()
) -> DataFrame:
    """Return one row per window and matching touch, with ``days_to_opportunity`` in calendar days."""
    windows = materialize(windows, "windows")
    return _join_touches(touches, windows, _find_skewed_accounts(windows), also_on)


def join_touches_with_rollups(touches: DataFrame, windows: DataFrame) -> DataFrame:
    """Join as in ``join_touches_to_windows``, adding the window's rollup columns to each row."""
    skewed_accounts = _find_skewed_accounts(windows)
    return _join_touches(
        touches, _build_rollups(touches, windows, skewed_accounts), skewed_accounts
    )


def join_touches_colocated_by_deal(touches: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the rows of ``join_touches_with_rollups``, colocated by deal unless a deal has very many.

    Touches are partitioned by account and joined within those partitions. The joined rows are
    shuffled only for accounts with very many touches or deals.
    """
    skewed_accounts = _find_skewed_accounts(windows)
    rollups = _build_rollups(touches, windows, skewed_accounts)

    def join_within_partitions(partitioned_touches: DataFrame) -> DataFrame:
        # Add the date first: a join directly after the repartition would choose its own partitioning.
        dated_touches = partitioned_touches.withColumn(
            "_day", to_calendar_date("touchpoint_at")
        )
        joined = dated_touches.join(rollups.hint("merge"), "account_id").filter(
            _IN_WINDOW_CONDITION
        )
        days_to_opportunity = days_between("_day", "created_at")
        return joined.withColumn("days_to_opportunity", days_to_opportunity).drop(
            "_day"
        )

    def join_and_rebalance(df: DataFrame) -> DataFrame:
        return _join_touches(df, rollups, skewed_accounts).hint(
            "rebalance", "opportunity_id"
        )

    account_touches = touches.filter("account_id IS NOT NULL")
    if skewed_accounts is None:
        return transform_by_key(
            account_touches, ["account_id"], join_within_partitions, join_and_rebalance
        )
    unskewed, skewed = (
        skew_join(account_touches, skewed_accounts, "account_id", how)
        for how in ("anti", "semi")
    )
    return union_by_name(
        [
            transform_by_key(
                unskewed, ["account_id"], join_within_partitions, join_and_rebalance
            ),
            join_and_rebalance(skewed),
        ]
    )


def _join_touches(
    touches: DataFrame,
    windows: DataFrame,
    skewed_accounts: DataFrame | None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    if skewed_accounts is not None:
        touches, windows = _salt_join_inputs(touches, windows, skewed_accounts)
        also_on = [*also_on, "shard"]
    joined = _join_by_period(touches, windows, "inner", also_on)
    return joined.withColumn(
        "days_to_opportunity", days_between("touchpoint_at", "created_at")
    )


def filter_credited_touches(touches: DataFrame, windows: DataFrame) -> DataFrame:
    """Keep touches that fall in at least one window, without duplicating them.

    An account's windows that end on the same day overlap, so they are merged before the join.
    """
    merged_windows = (
        windows.filter("opens_at < created_at")
        .groupBy("account_id", to_calendar_date("created_at").alias("closing_day"))
        .agg(
            F.min("opens_at").alias("opens_at"), F.max("created_at").alias("created_at")
        )
    )
    return _join_by_period(touches, merged_windows, "left_semi")


def rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial rollups."""
    return [
        F.sum("touch_count").alias("touch_count"),
        F.min("first_touch").alias("first_touch"),
        F.max("last_touch").alias("last_touch"),
    ]


def roll_up_touches(
    touches: DataFrame,
    windows: DataFrame,
    group_by: Sequence[str] = (),
    details: Sequence[str] = (),
) -> DataFrame:
    """Aggregate touches to one row per window and ``group_by`` value, omitting empty groups.

    Each rollup has the window's columns, ``touch_count``, and ``first_touch`` and ``last_touch``
    structs with the timestamp, key and ``details``. Accounts with few deals are joined and then
    aggregated. Skewed accounts get the same result from running totals, avoiding the join fan-out.
    """
    return _build_rollups(
        touches, windows, _find_skewed_accounts(windows), group_by, details
    )


def _build_rollups(
    touches: DataFrame,
    windows: DataFrame,
    skewed_accounts: DataFrame | None,
    group_by: Sequence[str] = (),
    details: Sequence[str] = (),
) -> DataFrame:
    touch_struct = F.struct(*TOUCH_ORDER, *details)
    per_touch_rollups = touches.select(
        "account_id",
        *group_by,
        "touchpoint_at",
        F.lit(1).cast("bigint").alias("touch_count"),
        touch_struct.alias("first_touch"),
        touch_struct.alias("last_touch"),
    )
    if skewed_accounts is None:
        partial_rollups = _join_by_period(per_touch_rollups, windows, "inner")
    else:
        unskewed_windows = skew_join(
            windows, skewed_accounts, "account_id", "left_anti"
        )
        joined = _join_by_period(per_touch_rollups, unskewed_windows, "inner")
        partial_rollups = union_by_name(
            [
                joined,
                *_build_partial_rollups(
                    per_touch_rollups, windows, skewed_accounts, group_by
                ),
            ]
        )
    return (
        partial_rollups.groupBy(*windows.columns, *group_by)
        .agg(*rollup_aggregates())
        .filter("touch_count > 0")
    )


def _build_partial_rollups(
    per_touch_rollups: DataFrame,
    windows: DataFrame,
    skewed_accounts: DataFrame,
    group_by: Sequence[str],
) -> list[DataFrame]:
    """Build partial aggregates that merge into the rollups for ``skewed_accounts``.

    A *series* is all touches for one account and ``group_by`` value. If a window contains the whole
    series, the series totals are its rollup. Otherwise the count uses inclusion-exclusion: touches
    before the window end, plus touches at or after the window start, minus the series total.
    """
    series_keys = ["account_id", *group_by]
    per_touch_rollups, windows = (
        skew_join(df, skewed_accounts, "account_id", "semi")
        for df in (per_touch_rollups, windows)
    )
    series_totals = per_touch_rollups.groupBy(*series_keys).agg(
        *rollup_aggregates(),
        F.min("touchpoint_at").alias("begins"),
        F.max("touchpoint_at").alias("ends"),
    )
    replicated_totals, salted_windows = _salt_join_inputs(
        series_totals, windows, skewed_accounts
    )
    # The join fans out, so set the partition count explicitly rather than let Spark size it by input.
    num_partitions = int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    overlaps = (
        salted_windows.repartition(num_partitions, "account_id", "shard")
        .hint("merge")
        .join(replicated_totals, ["account_id", "shard"])
        .filter("begins < created_at AND ends >= opens_at")
    )
    is_contained = F.expr("begins >= opens_at AND ends < created_at")
    partial_overlaps = materialize(
        overlaps.filter(~is_contained).select(
            *windows.columns, *group_by, "touch_count"
        ),
        "cut",
    )

    def aggregate_to_boundary(
        boundary_column: str,
        touch_column: str,
        aggregate: RunningAggregate,
        backwards: bool,
    ) -> DataFrame:
        boundary_rows = partial_overlaps.withColumns(
            {"touchpoint_at": F.col(boundary_column), "touch_count": F.lit(0)}
        )
        order_by = ["touchpoint_at", "touch_count", "first_touch", "opportunity_id"]
        aggregates = {"passed": total("touch_count"), "nearest": aggregate}
        cumulative = with_running_aggregates(
            union_by_name([per_touch_rollups, boundary_rows]),
            series_keys,
            order_by,
            aggregates,
            backwards,
        )
        return cumulative.filter("touch_count = 0").selectExpr(
            *windows.columns,
            *group_by,
            "passed AS touch_count",
            f"nearest AS {touch_column}",
        )

    return [
        overlaps.filter(is_contained),
        aggregate_to_boundary(
            "created_at", "last_touch", running_max("last_touch"), backwards=False
        ),
        aggregate_to_boundary(
            "opens_at", "first_touch", least("first_touch"), backwards=True
        ),
        partial_overlaps.withColumn("touch_count", -F.col("touch_count")),
    ]


def roll_up_touches_by_day(
    touches: DataFrame, windows: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Roll up touches per window, ``group_by`` value and calendar day, adding ``days_to_opportunity``."""
    dated_touches = touches.withColumn("day", to_calendar_date("touchpoint_at"))
    rollups = roll_up_touches(dated_touches, windows, [*group_by, "day"])
    return rollups.withColumn("days_to_opportunity", days_between("day", "created_at"))


def compute_linear_shares(
    touches: DataFrame, windows: DataFrame, group_by: str
) -> DataFrame:
    """Roll up touches by a channel or campaign column and add linear attribution credit."""
    deal_touch_count = F.sum("touch_count").over(
        Window.partitionBy("opportunity_id", "opens_at")
    )
    return with_credit(
        roll_up_touches(touches, windows, [group_by]),
        F.col("touch_count") / deal_touch_count,
    )


def with_credit(rows: DataFrame, weight: Column) -> DataFrame:
    """Add ``attribution_weight`` and the unrounded ``attributed_revenue_amount``."""
    return rows.withColumn("attribution_weight", weight).selectExpr(
        "*",
        "CAST(deal_amount AS double) * attribution_weight AS attributed_revenue_amount",
    )
