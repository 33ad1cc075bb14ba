"""Registry of streaming jobs, with each job's raw source table and optional lookup."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dealtrail.plans.models import Models
from dealtrail.sources.scratch import materialize
from dealtrail.sources.tables import Warehouse
from dealtrail.streaming import ads, crm, visitors, web_events
from dealtrail.streaming.runner import FILES_PER_BATCH, read_raw_stream


class StreamJob(NamedTuple):
    """A streaming job's source table, entry point and optional static lookup."""

    source: str
    start: Callable[..., StreamingQuery]
    lookup: Callable[[Models], DataFrame] | None = None


STREAM_JOBS = {
    "web-events": StreamJob("web_event", web_events.ingest_web_events),
    "sessions": StreamJob("web_event", visitors.maintain_sessions),
    "gap-sessions": StreamJob("web_event", visitors.maintain_gap_sessions),
    "identity-map": StreamJob(
        "web_event",
        visitors.maintain_identity_map,
        lambda models: models.merged_persons,
    ),
    "touch-windows": StreamJob(
        "web_event", visitors.maintain_touch_windows, lambda models: models.identity
    ),
    "ad-spend": StreamJob("search_campaign_stats", ads.maintain_ad_spend),
    "person-states": StreamJob("crm_person_change", crm.maintain_person_states),
    "deal-credit": StreamJob(
        "crm_opportunity",
        crm.credit_arriving_deals,
        lambda models: models.named_touches,
    ),
}
LIVE_TABLES = (
    web_events.EXPORTED_EVENTS,
    web_events.LIVE_EVENTS,
    visitors.SESSIONS,
    visitors.GAP_SESSIONS,
    visitors.IDENTITY_MAP,
    visitors.TOUCH_WINDOWS,
    ads.AD_TOTALS,
    crm.PERSON_STATES,
    crm.DEAL_CREDIT,
)


def start_job(
    name: str,
    source_dir: str,
    models: Models,
    warehouse: Warehouse,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start a job that streams files from ``source_dir``. Its lookup only refreshes on restart."""
    job = STREAM_JOBS[name]
    lookups = [materialize(job.lookup(models), "lookup")] if job.lookup else []
    stream_df = read_raw_stream(
        warehouse.spark, source_dir, job.source, files_per_batch
    )
    return job.start(stream_df, *lookups, warehouse, every)
