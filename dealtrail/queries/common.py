"""Default reporting dates and a table-building helper shared by the built-in queries."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from dealtrail.plans.build import LOADED_AT, build_run_metadata, overwrite_table
from dealtrail.plans.models import Models
from dealtrail.plans.options import Options
from dealtrail.sources.specs import TableSpec
from dealtrail.sources.tables import Warehouse

# For reproducible results, queries default to reporting on 2024 as of the first run of 2025.
# Q4 is the current period, and the earlier quarters are historical.
QUARTERLY_RUNS = (
    datetime(2024, 4, 1, 6),
    datetime(2024, 7, 1, 6),
    datetime(2024, 10, 1, 6),
    datetime(2025, 1, 1, 6),
)
PREVIOUS_RUN, RUN_TIME = QUARTERLY_RUNS[-2:]
SNAPSHOT_RUNS = (PREVIOUS_RUN, datetime(2024, 12, 31, 6), RUN_TIME)
SCORING_RUNS = (datetime(2024, 11, 1, 6), RUN_TIME)
CURRENT_PERIOD_START = datetime(2024, 10, 1)
# 30 days before the current period, so outcomes up to this date were fully observed by its start.
SETTLED_DATE = date(2024, 9, 1)


def build_table(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    target: str | None,
    run_time: datetime,
    check: Callable[[DataFrame], None] | None = None,
    **options,
) -> DataFrame:
    """Build a unified or mart table from the raw tables, write it and return the stored rows."""
    table = Warehouse(spark, target).table(spec)
    df = Models.from_parquet(spark, data_dir, **options).table(spec.name)
    overwrite_table(
        table, df, run_time, build_run_metadata(run_time, Options(**options)), check
    )
    return table.read().drop(LOADED_AT)
