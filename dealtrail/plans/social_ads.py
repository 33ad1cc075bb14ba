"""Incrementally load social ad campaigns and metrics, applying restatements from later files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dealtrail.functions.aggregates import keep_last
from dealtrail.functions.concurrency import run_concurrently
from dealtrail.operators.ads import linkedin_campaign_days, meta_ad_days
from dealtrail.plans import catalog
from dealtrail.sources.scratch import materialize, scratch_scope
from dealtrail.sources.social_feeds import (
    DELIVERY_ORDER,
    QUARANTINE,
    parse_valid_lines,
    validate_lines,
)
from dealtrail.sources.tables import StoredTable, Warehouse

FEED_TABLES = {
    "linkedin_history": catalog.LINKEDIN_VERSIONS,
    "linkedin_daily": catalog.LINKEDIN_CAMPAIGN_DAYS,
    "meta_history": catalog.META_VERSIONS,
    "meta_ad_daily": catalog.META_AD_DAYS,
}
_DAILY_TRANSFORM_BY_FEED = {
    "linkedin_daily": linkedin_campaign_days,
    "meta_ad_daily": meta_ad_days,
}


def transform_feed(validated_lines: DataFrame, feed: str) -> DataFrame:
    """Parse a feed's valid lines into the schema of its target table."""
    parsed = parse_valid_lines(validated_lines, feed)
    return (
        _DAILY_TRANSFORM_BY_FEED[feed](parsed)
        if feed in _DAILY_TRANSFORM_BY_FEED
        else parsed
    )


def merge_feed(
    validated_lines: DataFrame, feed: str, warehouse: Warehouse
) -> StoredTable:
    """Merge a feed's valid lines into its stored table.

    Rows retain their delivery metadata and the latest delivery is kept for each key, so the merge
    is idempotent and order-independent.
    """
    table = warehouse.table(FEED_TABLES[feed])
    with scratch_scope(warehouse.spark):
        updates = transform_feed(validated_lines, feed)
        table.merge(
            updates,
            lambda combined: keep_last(combined, table.spec.key, DELIVERY_ORDER),
        )
    return table


def load_social_feeds(lines: DataFrame, warehouse: Warehouse) -> None:
    """Deduplicate and quarantine invalid raw lines, then merge valid lines into the feed tables."""
    with scratch_scope(warehouse.spark):
        validated_lines = materialize(validate_lines(lines), "validated-lines")
        warehouse.table(QUARANTINE).upsert(
            validated_lines.filter("verdict <> 'ok'").distinct()
        )
        run_concurrently(
            warehouse.spark,
            lambda feed: merge_feed(validated_lines, feed, warehouse),
            FEED_TABLES,
        )
