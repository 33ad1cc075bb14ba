"""Sessionization of web events, by session id or by inactivity gap.

Both methods merge partial sessions, starting from one partial session per event. The same merge
logic therefore handles batch builds and incremental updates to stored sessions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealtrail.functions.aggregates import sort_key_struct
from dealtrail.functions.running import transform_by_key
from dealtrail.functions.times import epoch_seconds
from dealtrail.sources.raw import WEB

# The event names that count as a page view and as a conversion.
PAGE_VIEW = "page_view"
CONVERSION_EVENTS = ("form_submit", "demo_request", "content_download")

SESSION_KEY = ("user_pseudo_id", "ga_session_id", "ga_session_number")
SESSION_GAP = timedelta(minutes=30)

# Columns taken from a session's first event, in tie-breaking order for equal timestamps.
_ENTRY_FIELDS = (
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "utm_content",
    "gclid",
    "geo_country",
    "device_category",
    "device_browser",
)


def to_partial_sessions(events: DataFrame) -> DataFrame:
    """Convert each staged event to a single-event partial session."""
    event_name = F.col("event_name")
    return events.withColumns(
        {
            "session_start_at": F.col("event_at"),
            "session_end_at": F.col("event_at"),
            "landing_page": F.col("page_location"),
            "exit_page": F.col("page_location"),
            "event_count": F.lit(1).cast("bigint"),
            "page_view_count": (event_name == PAGE_VIEW).cast("bigint"),
            "total_engagement_time_msec": F.col("engagement_time_msec"),
            "has_conversion": event_name.isin(*CONVERSION_EVENTS),
        }
    )


def merge_sessions(parts: DataFrame) -> DataFrame:
    """Merge partial sessions that share a cookie, session id and session number."""
    merged = parts.groupBy(*SESSION_KEY).agg(
        # Aggregate the timestamps separately so queries that need no entry or exit skip the sort.
        F.min("session_start_at").alias("session_start_at"),
        F.max("session_end_at").alias("session_end_at"),
        F.min(
            sort_key_struct(["session_start_at", "landing_page", *_ENTRY_FIELDS])
        ).alias("entry"),
        F.max(sort_key_struct(["session_end_at", "exit_page"])).alias("exit"),
        F.sum("page_view_count").alias("page_view_count"),
        F.sum("event_count").alias("event_count"),
        F.sum("total_engagement_time_msec").alias("total_engagement_time_msec"),
        F.max("user_id").alias("user_id"),
        F.max("has_conversion").alias("has_conversion"),
    )
    duration = epoch_seconds("session_end_at") - epoch_seconds("session_start_at")
    return merged.select(
        *SESSION_KEY,
        "session_start_at",
        "session_end_at",
        duration.alias("session_duration_sec"),
        "page_view_count",
        "event_count",
        "total_engagement_time_msec",
        "entry.landing_page",
        "exit.exit_page",
        *(f"entry.{name}" for name in _ENTRY_FIELDS),
        "user_id",
        "has_conversion",
        F.lit(WEB).alias("source_system"),
    )


def stitch_sessions(events: DataFrame) -> DataFrame:
    """Aggregate events by cookie, session id and session number; null is a valid key value."""
    return merge_sessions(to_partial_sessions(events))


def stitch_sessions_in_bounded_tasks(events: DataFrame) -> DataFrame:
    """Run ``stitch_sessions`` in tasks of bounded size.

    Finding landing and exit pages requires sorting the events. In the scan stage, that sort would
    buffer an entire file split, which is many times larger in memory than on disk.
    """
    return transform_by_key(events, SESSION_KEY, stitch_sessions)


def _aggregate_sessions_by(parts: DataFrame, group_col: str) -> DataFrame:
    sessions = parts.groupBy("user_pseudo_id", group_col).agg(
        F.min("session_start_at").alias("session_start_at"),
        F.max("session_end_at").alias("session_end_at"),
        F.sum("event_count").alias("event_count"),
        F.sum("page_view_count").alias("page_view_count"),
        F.max("has_conversion").alias("has_conversion"),
    )
    return sessions.drop(group_col)


def merge_gap_sessions(parts: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge a cookie's partial sessions that are at most ``gap`` apart.

    Partial sessions that start in the same ``gap``-sized time bucket always belong together and are
    pre-aggregated. With a 30-minute gap, the window then processes at most 48 rows per cookie per
    day, regardless of event volume.
    """
    time_bucket = F.floor(epoch_seconds("session_start_at") / int(gap.total_seconds()))
    bucket_sessions = _aggregate_sessions_by(
        parts.withColumn("slot", time_bucket), "slot"
    )
    window = Window.partitionBy("user_pseudo_id").orderBy("session_start_at")
    previous_end = F.max("session_end_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = bucket_sessions.withColumn(
        "after_pause", F.col("session_start_at") > previous_end + F.lit(gap)
    )
    return _aggregate_sessions_by(
        flagged.withColumn("visit", F.count_if("after_pause").over(window)), "visit"
    )


def gap_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each cookie's events by inactivity gap, for when session ids are unreliable."""
    return merge_gap_sessions(
        to_partial_sessions(events.filter("user_pseudo_id IS NOT NULL")), gap
    )
