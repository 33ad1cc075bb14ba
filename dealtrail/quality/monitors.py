"""Data quality monitors for row count anomalies, null rates, category drift and cost spikes.

Thresholds are fractions compared with exact arithmetic, so boundary values are never flagged.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dealtrail.functions.aggregates import safe_divide, sum_or_zero
from dealtrail.functions.frames import create_literal_df, union_by_name
from dealtrail.functions.joins import skew_join
from dealtrail.functions.times import to_calendar_date, timestamp_literal
from dealtrail.quality.checks import TableResolver
from dealtrail.sources.raw import SOURCE_SYSTEMS, RawSource

TRAILING_DAYS = 7
VOLUME_TOLERANCE = Fraction(30, 100)
NULL_RATE_LIMIT = Fraction(5, 100)
SPIKE_FACTOR = Fraction(2)
USAGE_REPORT_DAYS = 30


def exceeds(value: Column, ratio: Fraction, baseline: Column) -> Column:
    """Return whether ``value > ratio * baseline`` in exact arithmetic; false if either is null."""
    return F.coalesce(
        value * ratio.denominator > baseline * ratio.numerator, F.lit(False)
    )


def _trailing_window(partition_col: str, date_col: str, days: int) -> WindowSpec:
    return (
        Window.partitionBy(partition_col)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(-days, -1)
    )


def count_daily_rows(name: str, df: DataFrame, time_col: str) -> DataFrame:
    """Return a table's ``row_count`` per ``check_date``, the calendar date of ``time_col``."""
    by_date = df.groupBy(
        F.lit(name).alias("table_name"), to_calendar_date(time_col).alias("check_date")
    )
    return by_date.agg(F.count("*").alias("row_count"))


def detect_row_count_anomalies(
    counts: DataFrame,
    trailing_days: int = TRAILING_DAYS,
    tolerance: Fraction = VOLUME_TOLERANCE,
) -> DataFrame:
    """Compare ``count_daily_rows`` output with its trailing mean. Missing days count as 0 rows."""
    next_date = F.lead("check_date").over(
        Window.partitionBy("table_name").orderBy("check_date")
    )
    filled_counts = (
        counts.withColumn(
            "last_day", F.coalesce(F.date_sub(next_date, 1), "check_date")
        )
        .selectExpr(
            "*", "explode(sequence(0, datediff(last_day, check_date))) AS later"
        )
        .selectExpr(
            "table_name",
            "date_add(check_date, later) AS check_date",
            "if(later = 0, row_count, 0) AS row_count",
        )
    )
    window = _trailing_window("table_name", "check_date", trailing_days)
    prior_rows = F.sum("row_count").over(window)
    prior_days = F.count("row_count").over(window)
    scaled_diff = F.col("row_count") * prior_days - prior_rows
    return filled_counts.withColumns(
        {
            "avg_7d": safe_divide(prior_rows, prior_days),
            "deviation": safe_divide(scaled_diff, prior_rows),
            "is_anomaly": exceeds(
                F.abs(scaled_diff), tolerance, F.when(prior_rows > 0, prior_rows)
            ),
        }
    )


def compute_null_rates(
    tables: Mapping[str, DataFrame], threshold: Fraction = NULL_RATE_LIMIT
) -> DataFrame:
    """Compute the null rate of every column, scanning each table once."""

    def count_nulls(name: str, df: DataFrame) -> DataFrame:
        map_entries = ", ".join(
            f"'{column}', count(*) - count({column})" for column in df.columns
        )
        return df.selectExpr(
            "count(*) AS row_count", f"map({map_entries}) AS nulls"
        ).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.explode("nulls").alias("column_name", "null_count"),
        )

    return union_by_name(count_nulls(name, df) for name, df in tables.items()).select(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        safe_divide("null_count", "row_count").alias("null_rate"),
        exceeds(F.col("null_count"), threshold, F.col("row_count")).alias("is_flagged"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null, distinct and character counts per column for load reconciliation."""
    columns, unpivoted_dfs = [], []
    for name, df in tables.items():
        offset = len(columns)
        columns += [(offset + i, name, *column) for i, column in enumerate(df.dtypes)]
        string_casts = ", ".join(f"CAST({column} AS string)" for column in df.columns)
        exploded = df.selectExpr(
            f"posexplode(array({string_casts})) AS (position, value)"
        )
        unpivoted_dfs.append(
            exploded.selectExpr(f"position + {offset} AS number", "value")
        )
    column_stats = (
        union_by_name(unpivoted_dfs)
        .groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
            F.count("value").alias("distinct_count"),
            F.expr("sum(count * length(value)) AS characters"),
        )
    )
    column_metadata = create_literal_df(
        column_stats.sparkSession,
        columns,
        "number int, table_name string, column_name string, type string",
    )
    return (
        column_metadata.join(column_stats, "number", "left")
        .fillna(0)
        .selectExpr(
            "table_name",
            "column_name",
            "row_count",
            "null_count",
            "distinct_count",
            "if(type = 'string', characters, NULL) AS char_count",
        )
    )


def reconcile_staging(
    raw: RawSource, table_by_view: Mapping[str, str], resolve_view: TableResolver
) -> DataFrame:
    """Report raw and staged row counts per view, plus distinct emails or spend where present."""
    tagged_dfs, metadata_rows = [], []
    for view, table in table_by_view.items():
        staged, name_expr = resolve_view(view), f"'{view}' AS view_name"
        metric_cols = [
            column for column in ("email", "spend_amount") if column in staged.columns
        ]
        tagged_dfs.append(raw(table).selectExpr(name_expr, "false AS is_staged"))
        tagged_dfs.append(
            staged.selectExpr(name_expr, "true AS is_staged", *metric_cols)
        )
        metadata_rows.append((view, SOURCE_SYSTEMS[table], "email" in metric_cols))
    totals = (
        union_by_name(tagged_dfs)
        .groupBy("view_name")
        .agg(
            F.expr("count_if(NOT is_staged) AS raw_rows"),
            F.expr("count_if(is_staged) AS staged_rows"),
            F.count_distinct("email").alias("emails"),
            F.sum("spend_amount").cast("decimal(28,6)").alias("spend_amount"),
        )
    )
    view_metadata = create_literal_df(
        totals.sparkSession,
        metadata_rows,
        "view_name string, source_system string, has_emails boolean",
    )
    return view_metadata.join(totals, "view_name", "left").selectExpr(
        "view_name",
        "source_system",
        "zeroifnull(raw_rows) AS raw_rows",
        "zeroifnull(staged_rows) AS staged_rows",
        "if(has_emails, zeroifnull(emails), NULL) AS email_count",
        "spend_amount",
    )


def count_rows_by_period(
    df: DataFrame, time_col: str, current_from: datetime, *group_cols: str
) -> DataFrame:
    """Count rows per group in the baseline (before ``current_from``) and current periods."""
    is_baseline = F.col(time_col) < timestamp_literal(current_from)
    return df.groupBy(*group_cols).agg(
        F.count_if(is_baseline).alias("baseline_count"),
        F.count_if(~is_baseline).alias("current_count"),
    )


def detect_category_drift(counts_by_column: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each category's share of its column per period and flag new or missing categories.

    ``counts_by_column`` maps each monitored column to a ``count_rows_by_period`` result that
    includes it.
    """
    periods = ("baseline", "current")
    categories = (
        union_by_name(
            counts.withColumns({"column_name": F.lit(name), "category": F.col(name)})
            for name, counts in counts_by_column.items()
        )
        .groupBy("column_name", "category")
        .agg(
            *(
                sum_or_zero(f"{period}_count").alias(f"{period}_count")
                for period in periods
            )
        )
    )
    totals = categories.groupBy("column_name").agg(
        *(F.sum(f"{period}_count").alias(period) for period in periods)
    )
    return skew_join(categories, totals, "column_name").select(
        *categories.columns,
        *(
            safe_divide(f"{period}_count", period).alias(f"{period}_share")
            for period in periods
        ),
        F.expr(
            """CASE WHEN baseline_count = 0 THEN 'new' WHEN current_count = 0 THEN 'gone'
                    ELSE 'kept' END AS drift"""
        ),
    )


def detect_usage_spikes(
    usage: DataFrame,
    run_date: date,
    report_days: int = USAGE_REPORT_DAYS,
    trailing_days: int = TRAILING_DAYS,
    spike_factor: Fraction = SPIKE_FACTOR,
) -> DataFrame:
    """Compare recent daily compute credits per warehouse with the trailing mean of active days."""
    report_start = run_date - timedelta(days=report_days)
    scan_start = datetime.combine(
        report_start - timedelta(days=trailing_days), datetime.min.time()
    )
    daily_usage = (
        usage.filter(F.col("start_time") >= timestamp_literal(scan_start))
        .groupBy(to_calendar_date("start_time").alias("usage_date"), "warehouse_name")
        .agg(F.sum("credits_used").alias("credits_used"))
    )
    window = _trailing_window("warehouse_name", "usage_date", trailing_days)
    prior_credits = F.sum("credits_used").over(window)
    active_days = F.count("credits_used").over(window)
    flagged_usage = daily_usage.withColumns(
        {
            "avg_7d": safe_divide(prior_credits, active_days),
            "is_spike": exceeds(
                F.col("credits_used") * active_days, spike_factor, prior_credits
            ),
        }
    )
    return flagged_usage.filter(F.col("usage_date") >= report_start)
