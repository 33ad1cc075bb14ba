"""End-to-end tests for the command-line interface."""

import shlex

import pytest

from dealtrail.cli import main
from dealtrail.plans.catalog import (
    META_AD_DAYS,
    PERSON_FEATURES,
    PERSON_HISTORY,
    SCORES,
)
from dealtrail.streaming.crm import PERSON_STATES
from tests.rows import values


@pytest.fixture
def run(spark, capsys, small_tables, warehouse, tmp_path):
    path_options = {
        "source": f"--source {small_tables}",
        "target": f"--target {warehouse.root}",
    }

    def run_command(command):
        exit_code = main(
            shlex.split(command.format(**path_options, folder=tmp_path / "folder")),
            spark,
        )
        return exit_code, "".join(capsys.readouterr())

    return run_command


def test_freshness_fails_when_sources_are_stale(run):
    assert run("freshness {source} --run-time 2020-01-01T06:00")[0] == 0
    exit_code, output = run("freshness {source} --run-time 2030-01-01T06:00+02:00")
    assert exit_code == 1 and "error: web_event" in output


def test_build_then_check_and_query_stored_tables(run):
    selection = "{source} {target} --select unf_account unf_campaign"
    assert run(f"build {selection}") == (0, "2 tables written, 9 checks run: passed\n")
    assert run(f"daily {selection}")[0] == 0
    assert run(f"check {selection}") == (0, "0 tables written, 9 checks run: passed\n")
    join_query = "'SELECT a.source_system FROM unf_account a JOIN stg_crm_account USING (account_id)'"
    assert "salesforce" in run("sql {source} {target} --statement " + join_query)[1]
    assert "/unf_account/data/write=" in run("unused-folders {target}")[1]


def test_failed_check_sets_exit_code_and_violations_can_be_listed(run):
    exit_code, output = run("check {source} {target} --select web_event")
    assert exit_code == 1 and "error: not_null on web_event.user_pseudo_id" in output
    assert (
        "NULL" in run("violations {source} --name web_event --column user_pseudo_id")[1]
    )


def test_standalone_jobs_populate_their_tables(
    spark, run, warehouse, small_tables, tmp_path
):
    changes_df = spark.read.parquet(f"{small_tables}/crm_person_change.parquet")
    changes_df.write.parquet(str(tmp_path / "folder"))
    run("stream {source} {target} --job person-states --files {folder}")
    run("snapshot {source} {target}")
    run("load-social-feeds {source} {target}")
    run("restate {source} {target} --since 2024-01-01 --run-time 2024-02-01")
    for spec in (PERSON_STATES, PERSON_HISTORY, META_AD_DAYS, PERSON_FEATURES):
        assert not warehouse.table(spec).read().isEmpty()


def test_daily_workflow_builds_scores_monitors_and_publishes(
    spark, run, warehouse, tmp_path
):
    run_time_option = "--run-time 2024-04-01"
    tables = "unified features feat_account_signals outcomes"
    run(
        f"daily {{source}} {{target}} {run_time_option} --social-ads --person-versions --select {tables}"
    )
    assert run(f"score {{target}} {run_time_option}")[0] == 2
    assert (
        run("train {target} --until 2024-02-01")[0]
        == run(f"score {{target}} {run_time_option}")[0]
        == 0
    )
    assert values(
        warehouse.table(SCORES).read().select("model_name").distinct(), "model_name"
    ) == [
        "churn",
        "lead",
    ]
    assert not warehouse.table(PERSON_HISTORY).read().isEmpty()
    assert (
        "row_count"
        in run(f"monitor {{source}} {{target}} {run_time_option} --rows 1000")[1]
    )
    assert (
        "published unf_daily_ad_spend"
        in run("publish {target} --destination {folder}")[1]
    )
    spend_df = spark.read.parquet(str(tmp_path / "folder" / "unf_daily_ad_spend"))
    assert spend_df.select("platform").distinct().count() == 3
    assert run("compact {target}") == (0, "")
