"""Tests for build step selection, strict mode, failure recovery and namespace isolation."""

from pathlib import Path

import pytest

from dealtrail.plans import catalog
from dealtrail.plans.audit import summarize_checks, summarize_run
from dealtrail.plans.build import (
    Build,
    run_daily_build,
    run_validation_build,
    get_validation_warehouse,
)
from dealtrail.plans.lineage import (
    CORE_LAYERS,
    STAGES,
    MATERIALIZED_STEPS,
    select_steps,
)
from dealtrail.plans.models import Models
from dealtrail.sources import extracts, scratch
from dealtrail.sources.extracts import CSV_DIALECT
from dealtrail.sources.raw import CORE_TABLES
from dealtrail.sources.tables import StoredTable
from tests.compare import assert_same_rows
from tests.rows import at, configured, make_contact, deal, source, values, visit

RUN = at("2024-01-20 06:00")
NEXT_RUN = at("2024-01-27 06:00")
CORE = [step.name for step in select_steps(CORE_LAYERS) if step.spec]


def make_valid_source(spark, **overrides):
    """Build a source with two accounts, one deal each, and one contact's visit for the first."""
    tables = {
        "crm_account": [{"id": "firm"}, {"id": "rival"}],
        "crm_contact": [make_contact()],
        "crm_opportunity": [
            deal("ours", "2024-01-15"),
            deal("theirs", "2024-01-15", 5, "rival"),
        ],
        "web_event": [visit("2024-01-01", ga_session_id=1)],
    }
    return source(spark, **tables | overrides)


def get_stored_table_names(*selectors):
    return {step.name for step in select_steps(selectors) if step.spec}


def test_each_stage_depends_only_on_earlier_stages():
    upstream_steps = set()
    for stage in STAGES:
        assert {name for step in stage for name in step.needs} <= upstream_steps
        upstream_steps |= {step.name for step in stage}


def test_selectors():
    dependents = {"unf_stage_transition", "mrt_attribution", "feat_person_scoring"}
    assert get_stored_table_names("unf_person+") == {"unf_person", *dependents}
    assert get_stored_table_names("unf_daily_ad_spend++") == {
        "unf_daily_ad_spend",
        "mrt_campaign_roi",
    }
    assert get_stored_table_names("crm_account+", "marts") == {
        "unf_account",
        "mrt_attribution",
    }
    assert len(get_stored_table_names("unified")) == 8 and len(CORE) == 10
    with pytest.raises(LookupError):
        select_steps(["unf_nothing"])


def test_partial_build_fails_fast_on_missing_inputs(spark, warehouse):
    with pytest.raises(LookupError, match="never built"):
        Build(make_valid_source(spark), warehouse, RUN).run("unf_person+")
    assert not Path(warehouse.root).exists()


def test_rebuilding_persons_updates_attribution_without_rewriting_touches(
    spark, warehouse
):
    Build(make_valid_source(spark), warehouse, RUN).run(check=False)
    attribution_table = warehouse.table(catalog.ATTRIBUTION)
    assert values(attribution_table.read(), "opportunity_id") == ["ours"]
    updated_source = make_valid_source(
        spark, crm_contact=[make_contact(account="rival")]
    )
    result = Build(updated_source, warehouse, NEXT_RUN).run("unf_person+", check=False)
    assert set(result.written) == get_stored_table_names("unf_person+")
    assert values(attribution_table.read(), "opportunity_id", "loaded_at") == [
        ("theirs", NEXT_RUN)
    ]
    touches_df = warehouse.table(catalog.TOUCHPOINTS).read()
    assert values(touches_df, "account_id", "loaded_at") == [("firm", RUN)]


def test_strict_build_blocks_tables_downstream_of_failed_check(spark, warehouse):
    raw = make_valid_source(
        spark,
        crm_opportunity=[deal("orphan", "2024-01-15", account="unknown")],
        crm_contact=[make_contact(), make_contact("unattached", account=None)],
    )
    result = Build(raw, warehouse, RUN, strict=True).run()
    assert result.failed_tables == {"unf_opportunity"} and not result.passed
    assert [check.table_name for check in result.checks if check.status == "warn"] == [
        "crm_contact"
    ]
    assert result.blocked == ["mrt_attribution"]
    assert not warehouse.table(catalog.ATTRIBUTION).exists()
    assert warehouse.table(catalog.PERSON_FEATURES).exists()


def test_interrupted_daily_build_resumes_on_restart(spark, warehouse, monkeypatch):
    raw = make_valid_source(spark)
    original_commit = StoredTable._commit

    def interrupt_feature_commit(table, *args):
        if table.spec == catalog.PERSON_FEATURES:
            raise InterruptedError
        original_commit(table, *args)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(StoredTable, "_commit", interrupt_feature_commit)
        run_daily_build(raw, warehouse, RUN)
    assert warehouse.table(catalog.PERSON_FEATURES).read().isEmpty()

    result = run_daily_build(raw, warehouse, RUN)
    assert result.written == ["feat_person_scoring"]
    assert result.passed and len(result.checks) == 88
    assert warehouse.table(catalog.FRESHNESS_RESULTS).read().count() == 9
    summary = {
        row.table_name: row[2:] for row in summarize_run(warehouse, RUN).collect()
    }
    assert summary.keys() == set(CORE) and summary["feat_person_scoring"] == (2, 2)


def test_reports_from_stored_tables_match_reports_from_raw_tables(
    spark, small_tables, warehouse
):
    run_time = at("2025-01-01")
    models = Models.from_parquet(spark, small_tables, run_date=run_time.date())
    Build(models.raw, warehouse, run_time).run("unified", "reports", check=False)
    for name in get_stored_table_names("reports"):
        stored_df = warehouse.table(MATERIALIZED_STEPS[name].spec).read()
        expected_df = models.table(name)
        assert_same_rows(stored_df.select(expected_df.columns), expected_df)


def test_validation_build_uses_isolated_namespace_and_fails_on_errors(
    spark, warehouse, tmp_path
):
    raw = make_valid_source(
        spark, crm_lead=[{"id": "lead", "status": "Odd", "email": "l@firm.example"}]
    )
    for name in CORE_TABLES:
        raw(name).write.options(**CSV_DIALECT).csv(str(tmp_path / "extracts" / name))
    result = run_validation_build(
        str(tmp_path / "extracts"), warehouse, "change-7", RUN
    )
    assert result.failed_tables == {"crm_lead"} and sorted(result.written) == sorted(
        CORE
    )
    assert [path.name for path in Path(warehouse.root).iterdir()] == [
        "validation_change-7"
    ]
    summary_df = summarize_checks(get_validation_warehouse(warehouse, "change-7"), RUN)
    assert values(summary_df, "check_group", "check_count", "error_count") == [
        ("derived", 23, 0),
        ("rules", 3, 0),
        ("staging", 24, 1),
        ("unified", 38, 0),
    ]
    with pytest.raises(ValueError):
        get_validation_warehouse(warehouse, "../production")


def test_validation_build_splits_large_file_and_cleans_up_scratch_files(
    spark, warehouse, tmp_path, monkeypatch
):
    raw = source(
        spark, web_event=200 * [visit("2024-01-01", page_title='two\n"lines"')]
    )
    for name in CORE_TABLES:
        raw(name).coalesce(1).write.options(**CSV_DIALECT).csv(
            str(tmp_path / "extracts" / name)
        )
    monkeypatch.setattr(extracts, "WHOLE_FILE_BYTES", 4000, raising=False)
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "scratch"))
    monkeypatch.setattr(Build, "run", lambda _: list(tmp_path.glob("scratch/*")))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        remaining_scratch_paths = run_validation_build(
            str(tmp_path / "extracts"), warehouse, "large", RUN
        )
    events_df = extracts.warehouse_source(get_validation_warehouse(warehouse, "large"))(
        "web_event"
    )
    assert values(events_df, "page_title") == 200 * ['two\n"lines"']
    assert len(events_df.inputFiles()) >= 4 and remaining_scratch_paths == []
