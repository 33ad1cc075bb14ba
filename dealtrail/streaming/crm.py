"""Incrementally update person states and deal attribution from streams of CRM records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dealtrail.functions.aggregates import keep_last
from dealtrail.operators.credit_reports import deal_channel_credit
from dealtrail.operators.history import latest_edits
from dealtrail.operators.lookback import LOOKBACK_DAYS, deal_windows
from dealtrail.operators.staging import stage_opportunities
from dealtrail.operators.touches import TOUCH_ORDER
from dealtrail.sources.scratch import materialize
from dealtrail.sources.specs import TableSpec, partition_by_bucket, partition_by_week
from dealtrail.sources.tables import CommitMetadata, StoredTable, Warehouse
from dealtrail.streaming.runner import write_stream_to_tables

TOUCHES_PER_BUCKET = 2_000_000

PERSON_STATES = TableSpec(
    "live_person_state",
    """person_id string, change_id bigint, person_status string, title string, account_id string,
    system_modstamp timestamp_ntz""",
    key=("person_id",),
    cluster_by=("person_id",),
    combine=latest_edits,
)
# A deal's creation date is immutable, so its existing credit is always in one known partition.
DEAL_CREDIT = TableSpec(
    "live_deal_credit",
    """opportunity_id string, channel_name string, touch_count bigint, attribution_weight double,
    attributed_revenue_amount double, created_on date""",
    key=("opportunity_id", "created_on"),
    partitioning=partition_by_week("created_on"),
)


def maintain_person_states(
    edits: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each person's latest status, title and account, even with out-of-order edits."""
    table = warehouse.table(PERSON_STATES)

    def process_batch(batch_df: DataFrame, progress: CommitMetadata) -> None:
        table.append(latest_edits(batch_df), progress)

    return write_stream_to_tables(edits, {table: process_batch}, every)


def credit_arriving_deals(
    raw_deals: DataFrame,
    named_touches: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> StreamingQuery:
    """Compute linear attribution per channel for incoming deals, using a static touch timeline.

    A redelivered deal replaces its existing credit, or removes it if the deal was deleted.
    """
    table = warehouse.table(DEAL_CREDIT)
    touches_table = _bucket_by_account(named_touches)

    def process_batch(batch_df: DataFrame, progress: CommitMetadata) -> None:
        latest_deals_df = materialize(
            keep_last(batch_df, ["id"], ["system_modstamp"]), "deals"
        )
        windows_df = deal_windows(stage_opportunities(latest_deals_df), lookback_days)
        credit_df = deal_channel_credit(touches_table.matching(windows_df), windows_df)
        keys_df = latest_deals_df.selectExpr(
            "id AS opportunity_id", "date(created_date) AS created_on"
        )
        table.upsert(
            credit_df.join(keys_df, "opportunity_id"), progress, replacing=keys_df
        )

    return write_stream_to_tables(raw_deals, {table: process_batch}, every)


def _bucket_by_account(named_touches: DataFrame) -> StoredTable:
    """Write touches to a scratch table bucketed by account, so each batch can prune buckets."""
    touches_df = named_touches.select("account_id", *TOUCH_ORDER, "channel_name")
    touches_df = touches_df.filter("account_id IS NOT NULL")
    key_cols = ("account_id",)
    partitioning = partition_by_bucket(
        *key_cols, touches_df.count() // TOUCHES_PER_BUCKET + 1
    )
    spec = TableSpec(
        "account_touches", touches_df.schema.toDDL(), key_cols, key_cols, partitioning
    )
    table = Warehouse(touches_df.sparkSession).table(spec)
    table.replace(touches_df)
    return table
