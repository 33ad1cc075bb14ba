"""Web activity per person over 30-day sliding windows that end at the start of each Monday."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtrail.functions.joins import skew_join
from dealtrail.functions.times import to_calendar_date
from dealtrail.operators.identity import COOKIE_ID_COLUMN
from dealtrail.operators.sessions import PAGE_VIEW
from dealtrail.operators.touches import WEB_TOUCH_TYPES

WINDOW_DAYS = 30


def build_activity_windows(events: DataFrame, identity: DataFrame) -> DataFrame:
    """Aggregate staged ``events``, duplicates included, to one row per person and non-empty window.

    Events are pre-aggregated by day, so only the daily totals are exploded into windows.
    """
    cookie_to_person = identity.filter("person_id IS NOT NULL").select(
        COOKIE_ID_COLUMN, "person_id"
    )
    touches = events.filter(F.col("event_name").isin(*WEB_TOUCH_TYPES))
    is_page_view = F.col("event_name") == PAGE_VIEW
    daily_totals = (
        skew_join(touches, cookie_to_person, COOKIE_ID_COLUMN, "inner")
        .groupBy("person_id", to_calendar_date("event_at").alias("day"))
        .agg(
            F.count("*").alias("touch_count"),
            F.count_if(is_page_view).alias("page_view_count"),
            F.count_if(~is_page_view).alias("conversion_count"),
            F.max("event_at").alias("last_touch_at"),
        )
    )
    window_ends = F.sequence(
        F.unix_date(F.next_day("day", "Monday")),
        F.unix_date("day") + WINDOW_DAYS,
        F.lit(7),
    )
    exploded = daily_totals.withColumn("monday", F.explode(window_ends))
    return merge_windows(
        exploded.withColumn("as_of_date", F.date_from_unix_date("monday"))
    )


def merge_windows(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates by person and window."""
    count_columns = ("touch_count", "page_view_count", "conversion_count")
    return parts.groupBy("person_id", "as_of_date").agg(
        *(F.sum(name).alias(name) for name in count_columns),
        F.max("last_touch_at").alias("last_touch_at"),
    )
