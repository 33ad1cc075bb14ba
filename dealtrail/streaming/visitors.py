"""Incrementally update sessions, identities and activity windows from the raw web event stream."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealtrail.functions.joins import skew_join
from dealtrail.operators import activity, identity, sessions
from dealtrail.operators.identity import COOKIE_ID_COLUMN
from dealtrail.operators.staging import stage_web_events
from dealtrail.sources.scratch import materialize
from dealtrail.sources.specs import TableSpec, partition_by_value, partition_by_week
from dealtrail.sources.tables import CommitMetadata, Warehouse
from dealtrail.streaming.runner import write_stream_to_tables

# If the key includes a time column, a batch rewrites only the few affected partitions. Session and
# cookie keys can't be pruned by time, so those batches are appended and merged on read.
SESSIONS = TableSpec(
    "live_session",
    """user_pseudo_id string, ga_session_id string, ga_session_number bigint,
    session_start_at timestamp_ntz, session_end_at timestamp_ntz, session_duration_sec bigint,
    page_view_count bigint, event_count bigint, total_engagement_time_msec bigint,
    landing_page string, exit_page string, utm_source string, utm_medium string,
    utm_campaign string, utm_content string, gclid string, geo_country string,
    device_category string, device_browser string, user_id string, has_conversion boolean,
    source_system string""",
    key=sessions.SESSION_KEY,
    cluster_by=(COOKIE_ID_COLUMN,),
    combine=sessions.merge_sessions,
)
GAP_SESSIONS = TableSpec(
    "live_gap_session",
    """user_pseudo_id string, session_start_at timestamp_ntz, session_end_at timestamp_ntz,
    event_count bigint, page_view_count bigint, has_conversion boolean""",
    key=(COOKIE_ID_COLUMN, "session_end_at"),
    partitioning=partition_by_week("session_end_at"),
)
IDENTITY_MAP = TableSpec(
    "live_identity_map",
    "user_pseudo_id string, email string, first_identified_at timestamp_ntz, person_id string",
    key=(COOKIE_ID_COLUMN,),
    cluster_by=(COOKIE_ID_COLUMN,),
    combine=identity.earliest_claims,
)
TOUCH_WINDOWS = TableSpec(
    "live_touch_window",
    """person_id string, as_of_date date, touch_count bigint, page_view_count bigint,
    conversion_count bigint, last_touch_at timestamp_ntz""",
    key=("person_id", "as_of_date"),
    partitioning=partition_by_value("as_of_date"),
)


def maintain_sessions(
    raw_events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the session table, updating existing sessions when late events arrive."""
    table = warehouse.table(SESSIONS)

    def process_batch(events_df: DataFrame, progress: CommitMetadata) -> None:
        table.append(sessions.stitch_sessions_in_bounded_tasks(events_df), progress)

    return write_stream_to_tables(
        stage_web_events(raw_events), {table: process_batch}, every
    )


def maintain_gap_sessions(
    raw_events: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    gap: timedelta = sessions.SESSION_GAP,
) -> StreamingQuery:
    """Sessionize events by inactivity gap. A late event can extend a session or merge two."""
    table = warehouse.table(GAP_SESSIONS)

    def process_batch(events_df: DataFrame, progress: CommitMetadata) -> None:
        new_sessions_df = materialize(sessions.gap_sessions(events_df, gap), "arrived")
        bounds_df = new_sessions_df.groupBy(COOKIE_ID_COLUMN).agg(
            (F.min("session_start_at") - F.lit(gap)).alias("reach_from"),
            (F.max("session_end_at") + F.lit(gap)).alias("reach_to"),
        )
        overlap_expr = "session_end_at >= reach_from AND session_start_at <= reach_to"
        (first_week,) = bounds_df.agg(
            F.trunc(F.min("reach_from").cast("date"), "week")
        ).first()
        recent_df = table.read(since=first_week or date.max)
        matched_df = materialize(
            skew_join(
                recent_df, bounds_df, COOKIE_ID_COLUMN, "left_semi", overlap_expr
            ),
            "nearby",
        )
        merged_df = sessions.merge_gap_sessions(
            matched_df.unionByName(new_sessions_df), gap
        )
        table.upsert(merged_df, progress, replacing=matched_df)

    return write_stream_to_tables(
        stage_web_events(raw_events), {table: process_batch}, every
    )


def maintain_identity_map(
    raw_events: DataFrame,
    persons: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the cookie-to-person map, using each cookie's earliest email by event time.

    An earlier identification that arrives late replaces all of the cookie's person rows.
    """
    table = warehouse.table(IDENTITY_MAP)

    def process_batch(events_df: DataFrame, progress: CommitMetadata) -> None:
        table.append(
            identity.resolve_identity(
                events_df.dropna(subset=COOKIE_ID_COLUMN), persons
            ),
            progress,
        )

    return write_stream_to_tables(
        stage_web_events(raw_events), {table: process_batch}, every
    )


def maintain_touch_windows(
    raw_events: DataFrame,
    identity_map: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each identified person's web activity totals for the 30 days before each Monday."""
    table = warehouse.table(TOUCH_WINDOWS)

    def process_batch(events_df: DataFrame, progress: CommitMetadata) -> None:
        windows_df = activity.build_activity_windows(events_df, identity_map)
        table.merge(windows_df, activity.merge_windows, progress)

    return write_stream_to_tables(
        stage_web_events(raw_events), {table: process_batch}, every
    )
