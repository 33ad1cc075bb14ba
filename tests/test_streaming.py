"""Streaming output matches batch output regardless of arrival order, batching and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from dealtrail.operators.activity import build_activity_windows
from dealtrail.operators.credit_reports import deal_channel_credit
from dealtrail.operators.history import latest_edits
from dealtrail.operators.sessions import gap_sessions
from dealtrail.operators.staging import stage_web_events
from dealtrail.plans.models import Models
from dealtrail.sources.tables import StoredTable
from dealtrail.streaming import ads, crm, visitors, web_events
from dealtrail.streaming.jobs import STREAM_JOBS, start_job
from dealtrail.streaming.runner import write_stream_to_tables, read_raw_stream
from tests.compare import assert_same_rows
from tests.rows import (
    at,
    make_contact,
    deal,
    make_event,
    raw_rows,
    source,
    values,
    visit,
)

HAS_COOKIE = "user_pseudo_id IS NOT NULL"


def distinct_events(models):
    return stage_web_events(
        models.raw("web_event").drop("synced_at").distinct()
    ).filter(HAS_COOKIE)


# Job name -> (target table spec, function computing the batch result over the full input).
EXPECTED = {
    "web-events": (web_events.LIVE_EVENTS, distinct_events),
    "sessions": (visitors.SESSIONS, lambda m: m.sessions),
    "gap-sessions": (visitors.GAP_SESSIONS, lambda m: gap_sessions(m.events)),
    "identity-map": (visitors.IDENTITY_MAP, lambda m: m.identity.filter(HAS_COOKIE)),
    "touch-windows": (
        visitors.TOUCH_WINDOWS,
        lambda m: build_activity_windows(m.events, m.identity),
    ),
    "ad-spend": (ads.AD_TOTALS, lambda m: m.ad_metrics),
    "person-states": (
        crm.PERSON_STATES,
        lambda m: latest_edits(m.raw("crm_person_change")),
    ),
    "deal-credit": (
        crm.DEAL_CREDIT,
        lambda m: deal_channel_credit(m.named_touches, m.windows),
    ),
}


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that appends input for a job and runs it until all input is processed."""

    def write_and_run(job, rows, models=None):
        input_dir = str(tmp_path / "deliveries")
        source_table = STREAM_JOBS[job].source
        input_df = (
            raw_rows(spark, source_table, rows) if isinstance(rows, list) else rows
        )
        input_df.write.mode("append").parquet(input_dir)
        start_job(job, input_dir, models, warehouse).awaitTermination()

    return write_and_run


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_stream_matches_batch_with_out_of_order_input_and_post_commit_failure(
    spark, awkward_tables, warehouse, deliver, monkeypatch, job
):
    models = Models.from_parquet(spark, awkward_tables)
    original_commit = StoredTable._commit
    first, second, third = models.raw(STREAM_JOBS[job].source).randomSplit(
        [1.0] * 3, seed=4
    )

    def commit_then_fail(table, *args):
        original_commit(table, *args)
        if table.path.startswith(warehouse.root):
            raise InterruptedError

    deliver(job, first, models)
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(StoredTable, "_commit", commit_then_fail)
        deliver(job, second, models)
    deliver(job, third, models)
    spec, build_expected = EXPECTED[job]
    assert warehouse.table(spec).progress() == {"batch": 2}
    actual_df = warehouse.table(spec).read().drop("fingerprint", "created_on")
    assert_same_rows(actual_df, build_expected(models))


@pytest.mark.parametrize(
    "job", ["sessions", "gap-sessions", "identity-map", "person-states", "deal-credit"]
)
def test_micro_batch_does_not_scan_or_rewrite_history(
    spark, warehouse, deliver, monkeypatch, job
):
    def make_rows(day):
        change = {"change_id": 1, "person_id": "ann", "system_modstamp": at(day)}
        return [
            {"person-states": change, "deal-credit": deal(day, day)}.get(
                job, visit(day)
            )
        ]

    def scan_spy(table, schema, folders):
        scanned.append(table.spec.name)
        return original_scan(table, schema, folders)

    models = Models(
        source(spark, web_event=[visit("2024-01-01")], crm_contact=[make_contact()])
    )
    table = warehouse.table(EXPECTED[job][0])
    original_scan = StoredTable._scan
    scanned = []
    deliver(job, make_rows("2024-02-01"), models)
    existing_files = set(table.read().inputFiles())
    monkeypatch.setattr(StoredTable, "_scan", scan_spy)
    deliver(job, make_rows("2024-05-01"), models)
    assert table.spec.name not in scanned
    assert existing_files and existing_files < set(table.read().inputFiles())


def test_backlog_is_processed_in_micro_batches_and_compacted(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("dealtrail.streaming.runner.COMPACTION_WIDTH", 2)
    changes_df = raw_rows(
        spark, "crm_person_change", [{"change_id": n} for n in range(5)]
    )
    changes_df.write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "in"))
    query = start_job(
        "person-states", str(tmp_path / "in"), None, warehouse, files_per_batch=1
    )
    query.awaitTermination()
    table = warehouse.table(crm.PERSON_STATES)
    assert (table.progress(), len(table.writes())) == ({"batch": 4}, 2)
    assert values(table.read(), "change_id") == [4]


def test_deduplicates_events_but_keeps_near_duplicates(warehouse, deliver):
    events = [
        make_event("2024-01-01", event_date="not a date"),
        make_event("2024-01-01", event_date="nor this"),
        make_event("2024-01-01 00:00:00.000001", event_date="nor this"),
        make_event("2024-01-01", utm_source=""),
        make_event("2024-01-01", utm_medium=""),
        make_event("2024-01-01", None),
    ]
    deliver("web-events", events * 2)
    deliver("web-events", [row | {"synced_at": at("2025-01-01")} for row in events])
    summary = web_events.summarize_ingestion(warehouse)
    assert values(summary, "stored_events", "quarantined_events", "cookie_count") == [
        (5, 1, 1)
    ]


def test_late_event_merges_gap_sessions_across_partitions(warehouse, deliver):
    deliver(
        "gap-sessions", [make_event("2024-01-07 23:30"), make_event("2024-01-08 00:30")]
    )
    table = warehouse.table(visitors.GAP_SESSIONS)
    assert table.read().count() == 2
    deliver("gap-sessions", [make_event("2024-01-08 00:00")])
    assert values(
        table.read(), "session_start_at", "session_end_at", "event_count"
    ) == [(at("2024-01-07 23:30"), at("2024-01-08 00:30"), 3)]


def test_earlier_identification_replaces_all_mappings_for_cookie(
    spark, warehouse, deliver
):
    contacts = [
        make_contact("ann"),
        make_contact("twin", email="ann@firm.example"),
        make_contact("bo"),
    ]
    models = Models(source(spark, crm_contact=contacts))
    table = warehouse.table(visitors.IDENTITY_MAP)
    deliver(
        "identity-map", [make_event("2024-03-01", user_id="ann@firm.example")], models
    )
    assert values(table.read(), "person_id") == ["ann", "twin"]
    deliver(
        "identity-map", [make_event("2024-01-01", user_id="bo@firm.example")], models
    )
    assert values(table.read(), "person_id") == ["bo"]


def test_soft_deleting_deal_removes_its_credit(spark, warehouse, deliver):
    models = Models(
        source(spark, web_event=[visit("2024-01-01")], crm_contact=[make_contact()])
    )
    deliver(
        "deal-credit", [deal("kept", "2024-02-01"), deal("gone", "2024-02-01")], models
    )
    deliver("deal-credit", [deal("gone", "2024-02-01", is_deleted=True)], models)
    assert values(warehouse.table(crm.DEAL_CREDIT).read(), "opportunity_id") == ["kept"]


def test_micro_batches_respect_file_limit_and_use_aqe(spark, warehouse, tmp_path):
    for name in ("one", "two", "three"):
        events = raw_rows(spark, "web_event", [make_event("2024-01-01")])
        events.coalesce(1).write.parquet(str(tmp_path / "in" / name))
    batch_stats = []

    def record_batch(batch_df, progress):
        plan = (
            batch_df.groupBy("event_name").count()._jdf.queryExecution().executedPlan()
        )
        batch_stats.append((progress["batch"], batch_df.count(), plan.nodeName()))

    stream = read_raw_stream(
        spark, str(tmp_path / "in"), "web_event", files_per_batch=2
    )
    write_stream_to_tables(
        stream, {warehouse.table(visitors.SESSIONS): record_batch}
    ).awaitTermination()
    assert batch_stats == [(0, 2, "AdaptiveSparkPlan"), (1, 1, "AdaptiveSparkPlan")]
