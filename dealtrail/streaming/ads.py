"""Incrementally update daily ad spend from a stream of partial search-ad metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dealtrail.operators import ads
from dealtrail.operators.staging import stage_search_stats
from dealtrail.sources.specs import TableSpec, partition_by_month
from dealtrail.sources.tables import CommitMetadata, Warehouse
from dealtrail.streaming.runner import write_stream_to_tables

# Totals are stored unrounded: rounding to cents per batch would accumulate rounding errors.
AD_TOTALS = TableSpec(
    "live_ad_total",
    "platform string, campaign_id string, report_date date, "
    + ", ".join(f"{name} {dtype}" for name, dtype in ads.AD_METRICS.items()),
    key=ads.AD_GRAIN,
    partitioning=partition_by_month("report_date"),
)


def maintain_ad_spend(
    raw_stats: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Merge incoming metrics into daily campaign totals, no matter how late they arrive."""
    table = warehouse.table(AD_TOTALS)

    def process_batch(stats_df: DataFrame, progress: CommitMetadata) -> None:
        table.merge(
            ads.aggregate_search_ad_metrics(stats_df), ads.total_ad_metrics, progress
        )

    return write_stream_to_tables(
        stage_search_stats(raw_stats), {table: process_batch}, every
    )


def read_current_ad_spend(warehouse: Warehouse) -> DataFrame:
    """Return the streaming totals with the schema of the unified spend table."""
    return ads.build_daily_ad_spend(warehouse.table(AD_TOTALS).read())
