"""Test daily build operations: SCD Type 2 person history, publishing and incident logging."""

from datetime import date

import duckdb
import pyarrow.parquet as pq
import pytest

from dealtrail.errors import BadArgument
from dealtrail.plans import catalog
from dealtrail.plans.build import Build
from dealtrail.plans.incidents import log_incidents
from dealtrail.plans.options import Options
from dealtrail.plans.publishing import publish_tables
from dealtrail.queries.common import QUARTERLY_RUNS
from dealtrail.queries.history import snapshot_person_history
from dealtrail.sources.files import Folder
from tests.compare import assert_same_rows
from tests.rows import at, make_contact, deal, source, values, visit

FIRST, SECOND, THIRD = (at(f"2024-01-{day} 06:00") for day in (10, 17, 24))


def test_resumed_snapshots_match_uninterrupted_run(spark, small_tables, warehouse):
    for num_runs in range(1, len(QUARTERLY_RUNS) + 1):
        runs = QUARTERLY_RUNS[:num_runs]
        resumed_df = snapshot_person_history(spark, small_tables, warehouse.root, runs)
    assert_same_rows(resumed_df, snapshot_person_history(spark, small_tables))


def test_rebuild_preserves_closed_versions_and_transition_timestamps(spark, warehouse):
    runs = [
        (FIRST, [make_contact(title="clerk"), make_contact("bo")]),
        (SECOND, [make_contact(title="boss", email="new@firm.example")]),
        (THIRD, [make_contact(title="boss", email="newer@firm.example")]),
    ]
    for run_time, contacts in runs:
        raw_source = source(spark, crm_contact=contacts)
        options = Options(person_versions=True)
        build = Build(raw_source, warehouse, run_time, options=options)
        build.run("unf_person", "unf_stage_transition", check=False)
    versions_df = warehouse.table(catalog.PERSONS).read()
    assert values(
        versions_df, "person_id", "valid_from", "valid_to", "title", "email"
    ) == [
        ("ann", FIRST, SECOND, "clerk", "ann@firm.example"),
        ("ann", SECOND, None, "boss", "newer@firm.example"),
        ("bo", FIRST, None, None, "bo@firm.example"),
    ]
    transitions_df = warehouse.table(catalog.STAGE_TRANSITIONS).read()
    expected = [("ann", at("2023-01-01")), ("bo", FIRST)]
    assert values(transitions_df, "person_id", "transitioned_at") == expected


def test_external_readers_see_one_version_of_rebuilt_mart(
    spark, warehouse, tmp_path, monkeypatch
):
    def run_build(run_time, amount):
        deals = [deal("only", "2024-01-05", amount)]
        events = [visit("2024-01-01")]
        raw_source = source(
            spark, web_event=events, crm_contact=[make_contact()], crm_opportunity=deals
        )
        Build(raw_source, warehouse, run_time).run("unified", "marts", check=False)

    def interrupt_final_rename(folder, name, new_name):
        if new_name == mart_dir.name:
            raise InterruptedError
        original_rename(folder, name, new_name)

    mart_dir = tmp_path / "open" / "mrt_attribution"
    original_rename = Folder.rename
    run_build(FIRST, 100)
    publish_tables(warehouse, str(mart_dir.parent))
    assert pq.read_table(mart_dir)["attributed_revenue_amount"].to_pylist() == [100]
    run_build(SECOND, 250)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Folder, "rename", interrupt_final_rename)
        publish_tables(warehouse, str(mart_dir.parent))
    assert publish_tables(warehouse, str(mart_dir.parent)) == [mart_dir.name]
    assert publish_tables(warehouse, str(mart_dir.parent)) == []
    rows = duckdb.sql(
        f"SELECT attributed_revenue_amount, loaded_at FROM '{mart_dir}/**/*.parquet'"
    )
    assert rows.fetchall() == [(250, SECOND)]
    assert pq.read_table(mart_dir).column_names == catalog.ATTRIBUTION.schema.names

    (tmp_path / "foreign" / mart_dir.name).mkdir(parents=True)
    with pytest.raises(BadArgument):
        publish_tables(warehouse, str(tmp_path / "foreign"))


def test_incident_log_deduplicates_per_day_and_retains_history(spark, warehouse):
    deals = [
        deal("orphan", "2024-01-05", 1, "unknown"),
        deal("loose", "2024-01-05", 1, None),
    ]
    raw_source = source(spark, crm_opportunity=deals)
    Build(raw_source, warehouse, FIRST).run(check=False)
    for run_time in (FIRST, at("2024-01-10 09:00"), SECOND):
        log_df = log_incidents(raw_source, warehouse, run_time)
    deal_incidents_df = log_df.filter("subject = 'unf_opportunity.account_id'")
    assert values(
        deal_incidents_df,
        "incident_date",
        "monitor",
        "severity",
        "observed",
        "respond_by",
    ) == [
        (date(2024, 1, 10), "integrity", "P1", 1.0, at("2024-01-10 07:00")),
        (date(2024, 1, 10), "null_rate", "P2", 0.5, at("2024-01-10 10:00")),
        (date(2024, 1, 17), "integrity", "P1", 1.0, at("2024-01-17 07:00")),
        (date(2024, 1, 17), "null_rate", "P2", 0.5, at("2024-01-17 10:00")),
    ]
    assert log_df.filter("monitor = 'freshness'").count() == 2 * 9
