"""Audit summaries of build output, computed from the stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealtrail.functions.frames import create_literal_df, union_by_name
from dealtrail.functions.times import timestamp_literal
from dealtrail.plans import catalog
from dealtrail.plans.lineage import CORE_LAYERS, select_steps
from dealtrail.quality.checks import ERROR, PASS, WARN
from dealtrail.sources.tables import Warehouse


def _aggregate_per_table(
    warehouse: Warehouse, selectors: Sequence[str], agg_expr: Column
) -> DataFrame:
    """Compute the row count and ``agg_expr`` for each selected table, including empty ones.

    ``agg_expr`` can reference ``first_column`` and ``stamp``, the run timestamp in the last column.
    """
    steps = [step for step in select_steps(selectors) if step.spec]
    table_dfs = [
        warehouse.table(step.spec)
        .read()
        .selectExpr(
            f"'{step.name}' AS table_name",
            f"'{step.layer}' AS layer",
            f"{step.spec.schema.names[0]} AS first_column",
            f"{step.spec.schema.names[-1]} AS stamp",
        )
        for step in steps
    ]
    table_layers = ((step.name, step.layer) for step in steps)
    placeholders = create_literal_df(
        warehouse.spark, table_layers, "table_name string, layer string"
    )
    grouped = union_by_name([*table_dfs, placeholders]).groupBy("table_name", "layer")
    return grouped.agg(F.count("stamp").alias("row_count"), agg_expr)


def summarize_tables(
    warehouse: Warehouse, selectors: Sequence[str] = CORE_LAYERS
) -> DataFrame:
    """Return each stored table's layer, row count and the distinct count of its first column."""
    return _aggregate_per_table(
        warehouse, selectors, F.count_distinct("first_column").alias("distinct_keys")
    )


def summarize_run(
    warehouse: Warehouse, run_time: datetime, selectors: Sequence[str] = CORE_LAYERS
) -> DataFrame:
    """Return each stored table's row count and how many rows the run at ``run_time`` wrote."""
    rows_written = F.count_if(F.col("stamp") == timestamp_literal(run_time)).alias(
        "rows_written"
    )
    return _aggregate_per_table(warehouse, selectors, rows_written).select(
        F.lit(run_time.date()).alias("run_date"),
        "table_name",
        "row_count",
        "rows_written",
    )


def summarize_published_tables(
    spark: SparkSession, destination: str, table_names: Sequence[str]
) -> DataFrame:
    """Return each published table's row count, write time range and attributed revenue.

    The tables are read as plain Parquet.
    """

    def summarize_table(name: str) -> DataFrame:
        df = spark.read.parquet(f"{destination}/{name}")
        timestamp_col = "loaded_at" if "loaded_at" in df.columns else "inserted_at"
        revenue_col = "attributed_revenue_amount"
        return df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"min({timestamp_col}) AS oldest_written_at",
            f"max({timestamp_col}) AS newest_written_at",
            f"sum({revenue_col if revenue_col in df.columns else 'double(NULL)'}) AS credited_amount",
        )

    return union_by_name(map(summarize_table, table_names))


def summarize_checks(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Return a run's check counts by status and total failures for each check group."""
    check_results = warehouse.table(catalog.CHECK_RESULTS).read()
    return (
        check_results.filter(F.col("run_at") == timestamp_literal(run_time))
        .groupBy("check_group")
        .agg(
            F.count("*").alias("check_count"),
            *(
                F.expr(f"count_if(status = '{s}') AS {s}_count")
                for s in (PASS, WARN, ERROR)
            ),
            F.sum("failures").alias("failure_count"),
        )
    )
