"""Check the age of each source's latest record against its freshness SLA."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtrail.functions.frames import union_by_name
from dealtrail.functions.times import (
    EPOCH,
    SECONDS_PER_HOUR,
    epoch_hours,
    timestamp_literal,
    seconds_between,
)
from dealtrail.quality.checks import ERROR, PASS, WARN
from dealtrail.sources.raw import CRM_TABLES, RawSource


class FreshnessThreshold(NamedTuple):
    """A source's timestamp column and its warning and error thresholds in hours."""

    column: str
    warn_hours: int
    error_hours: int


FRESHNESS_THRESHOLDS = {
    **dict.fromkeys(CRM_TABLES, FreshnessThreshold("system_modstamp", 12, 24)),
    "search_campaign_history": FreshnessThreshold("updated_at", 36, 48),
    "search_campaign_stats": FreshnessThreshold("report_date", 36, 48),
    "web_event": FreshnessThreshold("event_timestamp", 48, 72),
}
STALE_HOURS = 24


def check_freshness(
    raw: RawSource,
    now: datetime,
    thresholds: Mapping[str, FreshnessThreshold] = FRESHNESS_THRESHOLDS,
    stale_hours: int = STALE_HOURS,
) -> DataFrame:
    """Return each source's latest timestamp, age and status. Empty sources get an error status.

    ``is_stale`` applies ``stale_hours`` to all sources, measured from the latest timestamp
    truncated to the hour.
    """
    latest_timestamps = union_by_name(
        raw(name).selectExpr(
            f"'{name}' AS table_name",
            f"CAST(max({threshold.column}) AS timestamp_ntz) AS newest_at",
            f"{threshold.warn_hours} AS warn_hours",
            f"{threshold.error_hours} AS error_hours",
        )
        for name, threshold in thresholds.items()
    )
    age = (
        seconds_between("newest_at", timestamp_literal(now)).cast("double")
        / SECONDS_PER_HOUR
    )
    status = F.when(age <= F.col("warn_hours"), PASS).when(
        age <= F.col("error_hours"), WARN
    )
    is_stale = epoch_hours("newest_at") + stale_hours < -(
        (EPOCH - now) // timedelta(hours=1)
    )
    return latest_timestamps.select(
        "table_name",
        "newest_at",
        age.alias("age_hours"),
        status.otherwise(ERROR).alias("status"),
        F.coalesce(is_stale, F.lit(True)).alias("is_stale"),
    )
