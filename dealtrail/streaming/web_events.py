"""Ingest web events from an at-least-once stream and from daily JSON exports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealtrail.functions.frames import union_by_name
from dealtrail.functions.running import transform_by_key
from dealtrail.functions.times import to_calendar_date, from_epoch_micros
from dealtrail.operators.identity import COOKIE_ID_COLUMN
from dealtrail.operators.staging import stage_web_events
from dealtrail.session import create_isolated_session
from dealtrail.sources.raw import RAW_SCHEMAS
from dealtrail.sources.scratch import materialize
from dealtrail.sources.specs import TableSpec, partition_by_month, partition_by_week
from dealtrail.sources.tables import CommitMetadata, StoredTable, Warehouse
from dealtrail.streaming.runner import (
    BatchHandler,
    create_file_stream_reader,
    write_stream_to_tables,
)

_EVENT_COLUMNS = """
    event_date date, event_at timestamp_ntz, event_name string, user_pseudo_id string,
    user_id string, ga_session_id string, ga_session_number bigint, page_location string,
    page_title string, page_referrer string, engagement_time_msec bigint, utm_source string,
    utm_medium string, utm_campaign string, utm_content string, gclid string, geo_country string,
    geo_region string, geo_city string, device_category string, device_browser string,
    device_platform string, source_system string"""

# A daily export spans few weekly partitions, so its events are written without a shuffle.
EXPORTED_EVENTS = TableSpec(
    "exported_web_event",
    _EVENT_COLUMNS,
    partitioning=partition_by_week("event_at"),
    arrives_dealt=True,
)
LIVE_EVENTS = TableSpec(
    "live_web_event",
    f"{_EVENT_COLUMNS}, fingerprint binary",
    key=("event_at", "fingerprint"),
    cluster_by=("event_at",),
    partitioning=partition_by_week("event_at"),
    arrives_dealt=True,
)
QUARANTINED_EVENTS = replace(
    LIVE_EVENTS,
    name="quarantine_web_event",
    partitioning=partition_by_month("event_at"),
    arrives_dealt=False,
)

EXPORT_SCHEMA = RAW_SCHEMAS["web_event"].replace(
    "event_timestamp timestamp_ntz", "event_timestamp bigint"
)
# Keep input partitions small: each task sorts by week, and gzipped events expand ~15x in memory.
EXPORT_SPARK_CONF = {"spark.sql.files.maxPartitionBytes": "32m"}


def _dedupe_and_stage_events(rows: DataFrame) -> DataFrame:
    """Deduplicate and stage new events from a union of raw events and ``seen`` fingerprints.

    The fingerprint is a SHA-256 hash of all raw event columns except the ingestion timestamp.
    """
    cast_exprs = (f"CAST({name} AS string)" for name in rows.columns if name != "seen")
    fingerprint = F.expr(f"unhex(sha2(to_json(array({', '.join(cast_exprs)})), 256))")
    dedupe_window = Window.partitionBy("fingerprint", COOKIE_ID_COLUMN).orderBy(
        F.asc_nulls_last("seen")
    )
    new_events_df = (
        rows.withColumn("fingerprint", F.coalesce("seen", fingerprint))
        .withColumn("copy", F.row_number().over(dedupe_window))
        .filter("copy = 1 AND seen IS NULL")
    )
    return stage_web_events(new_events_df, "fingerprint")


def _make_new_events_handler(table: StoredTable, condition: str) -> BatchHandler:
    def process_batch(batch_df: DataFrame, progress: CommitMetadata) -> None:
        events_df = batch_df.filter(condition).drop("synced_at")
        keys_df = events_df.selectExpr("event_timestamp AS event_at", COOKIE_ID_COLUMN)
        seen_df = table.matching(keys_df, keys_df.columns).selectExpr(
            COOKIE_ID_COLUMN, "fingerprint AS seen"
        )
        combined_df = union_by_name([events_df, materialize(seen_df, "seen")])
        table.append(
            transform_by_key(combined_df, [COOKIE_ID_COLUMN], _dedupe_and_stage_events),
            progress,
        )

    return process_batch


def ingest_web_events(
    raw_events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate and store events, quarantining those without a cookie ID.

    Events have no ID, so they are deduplicated by fingerprint. Each batch is compared only with
    fingerprints in the partitions it covers, and existing events are never rewritten.
    """
    events_table = warehouse.table(LIVE_EVENTS)
    quarantine_table = warehouse.table(QUARANTINED_EVENTS)
    handlers = {
        events_table: _make_new_events_handler(
            events_table, "user_pseudo_id IS NOT NULL"
        ),
        quarantine_table: _make_new_events_handler(
            quarantine_table, "user_pseudo_id IS NULL"
        ),
    }
    return write_stream_to_tables(raw_events, handlers, every)


def summarize_ingestion(warehouse: Warehouse) -> DataFrame:
    """Count stored events, quarantined events and distinct cookies per day and event name."""
    ingested_df = union_by_name(
        warehouse.table(spec).read() for spec in (LIVE_EVENTS, QUARANTINED_EVENTS)
    )
    return ingested_df.groupBy(
        to_calendar_date("event_at").alias("event_day"), "event_name"
    ).agg(
        F.count("user_pseudo_id").alias("stored_events"),
        F.count_if(F.isnull("user_pseudo_id")).alias("quarantined_events"),
        F.count_distinct("user_pseudo_id").alias("cookie_count"),
    )


def read_web_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream raw events from JSON Lines exports, converting epoch microseconds to timestamps."""
    exports_df = (
        create_file_stream_reader(spark, EXPORT_SCHEMA)
        .option("mode", "FAILFAST")
        .json(source_dir)
    )
    return exports_df.withColumn(
        "event_timestamp", from_epoch_micros("event_timestamp")
    )


def load_web_exports(source_dir: str, warehouse: Warehouse) -> StoredTable:
    """Incrementally load new export files into the exported events table.

    Duplicates within an export are preserved, and late events go to their event-time partition.
    """
    table = warehouse.table(EXPORTED_EVENTS)
    spark = create_isolated_session(warehouse.spark, EXPORT_SPARK_CONF)
    events_df = stage_web_events(read_web_exports(spark, source_dir))
    write_stream_to_tables(events_df, {table: table.append}).awaitTermination()
    return table


def summarize_daily_events(events_df: DataFrame) -> DataFrame:
    """Aggregate staged events by day: event count, distinct cookies, first and last event time."""
    return events_df.groupBy(to_calendar_date("event_at").alias("event_day")).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("user_pseudo_id").alias("cookie_count"),
        F.min("event_at").alias("first_event_at"),
        F.max("event_at").alias("last_event_at"),
    )
