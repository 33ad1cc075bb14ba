"""Weekly point-in-time aggregations that avoid joining every fact to every later week.

Each fact is a *span*: it becomes active in some ``week`` and may expire in a later one. Each span
is converted to a positive and a negative delta, the deltas are summed per key and week, and a
cumulative sum over those weeks gives every measure. Cost scales with the input plus output rows,
and no window partition holds more than one row per calendar week.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealtrail.functions.times import to_calendar_date

STEP_DAYS = 7


@dataclass(frozen=True)
class Calendar:
    """The dates ``anchor + 7 * week`` for weeks ``first_week`` to ``last_week``."""

    anchor: date
    first_week: int
    last_week: int

    @classmethod
    def through(
        cls, anchor: date, run_date: date, since: date | None = None
    ) -> Calendar:
        """Create a calendar from ``anchor`` to ``run_date``, excluding dates before ``since``."""
        first_week = ceil(((since or anchor) - anchor).days / STEP_DAYS)
        return cls(anchor, max(first_week, 0), (run_date - anchor).days // STEP_DAYS)

    @classmethod
    def from_first_touch(cls, touchpoints: DataFrame, run_date: date) -> Calendar:
        """Create a calendar from the earliest touchpoint date to ``run_date``."""
        (first_date,) = touchpoints.agg(
            to_calendar_date(F.min("touchpoint_at"))
        ).first()
        return cls.through(first_date or run_date, run_date)

    @property
    def is_empty(self) -> bool:
        """Whether the calendar contains no dates."""
        return self.first_week > self.last_week

    def week_after(self, timestamp: Column | str, days: int = 0) -> Column:
        """Return the first week dated more than ``days`` after the date of ``timestamp``.

        Earlier weeks are clamped to the calendar's first week, so an incremental run reduces all
        history to one row per key in its first aggregation.
        """
        elapsed = F.datediff(to_calendar_date(timestamp), F.lit(self.anchor)) + days
        return F.greatest(
            F.floor(elapsed / STEP_DAYS).cast("int") + 1, F.lit(self.first_week)
        )

    def repeat_weekly(
        self, df: DataFrame, last_week: Column | None = None
    ) -> DataFrame:
        """Explode each row into one per ``as_of_date`` from its ``week`` to ``last_week``.

        ``last_week`` defaults to the end of the calendar.
        """
        weeks = F.sequence(
            "week", F.lit(self.last_week) if last_week is None else last_week
        )
        as_of_date = F.date_add(F.lit(self.anchor), F.col("week") * STEP_DAYS)
        exploded = df.filter(F.col("week") <= self.last_week).withColumn(
            "week", F.explode(weeks)
        )
        return exploded.withColumn("as_of_date", as_of_date).drop("week")


def build_distinct_count_spans(
    facts: DataFrame, key: str, end_col: str, measure_cols: Mapping[str, str]
) -> DataFrame:
    """Build spans that count distinct non-null values.

    ``measure_cols`` maps each measure to the column it counts. To avoid double counting a value,
    each of its spans is trimmed so that it does not overlap the earlier ones.
    """
    stack_args = ", ".join(
        f"'{measure}', {column}" for measure, column in measure_cols.items()
    )
    # Unlike unpivot, stack preserves the input partitioning in the query plan.
    value_spans = (
        facts.selectExpr(
            key,
            "week",
            end_col,
            f"stack({len(measure_cols)}, {stack_args}) AS (measure, value)",
        )
        .filter(f"value IS NOT NULL AND week < {end_col}")
        .groupBy(key, "measure", "value", "week")
        .agg(F.max(end_col).alias(end_col))
    )
    preceding_window = (
        Window.partitionBy(key, "measure", "value")
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return value_spans.withColumn(
        "week", F.greatest("week", F.max(end_col).over(preceding_window))
    ).selectExpr(
        key,
        "week",
        end_col,
        *(f"if(measure = '{name}', 1L, NULL) AS {name}" for name in measure_cols),
    )


def aggregate_spans_by_week(
    spans: DataFrame,
    entities: DataFrame,
    key: str,
    calendar: Calendar,
    sum_cols: Mapping[str, str | None],
    min_cols: Sequence[str] = (),
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key and ``as_of_date``, from the key's first span to the calendar's end.

    The result is inner joined to ``entities``, which filters the keys and adds its other columns.

    ``sum_cols`` maps each summed measure to the column holding the span's exclusive end week, or
    to ``None`` if it never expires. ``min_cols`` and ``max_cols`` are aggregated as a running
    minimum and maximum.
    """
    aggs = dict.fromkeys(sum_cols, F.sum) | dict.fromkeys(min_cols, F.min)
    aggs |= dict.fromkeys(max_cols, F.max)
    delta_exprs = [f"struct(week, {', '.join(aggs)})"]
    for end_col in dict.fromkeys(filter(None, sum_cols.values())):
        decrements = (
            f"{f'-{name}' if sum_cols.get(name) == end_col else 'NULL'} AS {name}"
            for name in aggs
        )
        delta_exprs.append(
            f"struct(if({end_col} < week, week, {end_col}) AS week, {', '.join(decrements)})"
        )
    weekly_deltas = (
        spans.selectExpr(key, f"inline(array({', '.join(delta_exprs)}))")
        .filter(F.col("week") <= calendar.last_week)
        .groupBy(key, "week")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggs.items()))
    )
    key_window = Window.partitionBy(key).orderBy("week")
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative = weekly_deltas.select(
        key,
        "week",
        F.lead("week", default=calendar.last_week + 1)
        .over(key_window)
        .alias("next_change"),
        *(
            agg_fn(name).over(cumulative_window).alias(name)
            for name, agg_fn in aggs.items()
        ),
    )
    enriched = cumulative.join(entities, key)
    return calendar.repeat_weekly(enriched, F.col("next_change") - 1).drop(
        "next_change"
    )
