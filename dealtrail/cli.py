"""Command-line interface. Exits with 1 on a data quality error and 2 on an expected job error."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from dealtrail import queries
from dealtrail.errors import BadArgument, Refusal
from dealtrail.operators.history import get_states_known_at
from dealtrail.operators.lookback import LOOKBACK_DAYS
from dealtrail.plans import catalog
from dealtrail.plans.build import (
    Build,
    BuildResult,
    run_daily_build,
    run_validation_build,
)
from dealtrail.plans.feature_tables import WEEKLY_MODELS, restate_features
from dealtrail.plans.incidents import log_incidents
from dealtrail.plans.lineage import CORE_LAYERS, STEPS, MATERIALIZED_STEPS
from dealtrail.plans.models import PREVIEW_ROWS, STAGING_VIEWS, Models
from dealtrail.plans.options import Options
from dealtrail.plans.publishing import publish_tables
from dealtrail.plans.scores import score_new_weeks, train_models
from dealtrail.plans.snapshots import read_validated_history, merge_snapshot
from dealtrail.plans.social_ads import FEED_TABLES, load_social_feeds
from dealtrail.quality.checks import ERROR, PASS
from dealtrail.quality.declared import CHECK_GROUPS
from dealtrail.quality.freshness import check_freshness
from dealtrail.session import start_session
from dealtrail.sources.extracts import load_extracts, warehouse_source
from dealtrail.sources.raw import RawSource, parquet_source
from dealtrail.sources.tables import Warehouse
from dealtrail.streaming.jobs import LIVE_TABLES, STREAM_JOBS, start_job
from dealtrail.streaming.runner import FILES_PER_BATCH
from dealtrail.streaming.web_events import load_web_exports


def _utc_time(text: str) -> datetime:
    """Parse an ISO timestamp or ``now`` into a naive UTC datetime, as used in all tables."""
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


# Tables that accumulate small files from incremental writes.
_INCREMENTAL_TABLES = {
    spec.name: spec
    for spec in (*LIVE_TABLES, *FEED_TABLES.values(), *catalog.ACCUMULATING_TABLES)
}
_MODEL_OPTIONS = " ".join(option.name.replace("_", "-") for option in fields(Options))

_OPTIONS = {
    "source": {
        "help": "folder of raw Parquet tables; default: the extracts loaded in the target"
    },
    "target": {"help": "folder of the stored tables"},
    "files": {"help": "folder in which the delivered files lie"},
    "run-time": {
        "type": _utc_time,
        "default": "now",
        "help": "ISO time of the run; default: now",
    },
    "run-id": {"help": "name of the validation run, such as a pull request's number"},
    "select": {
        "nargs": "+",
        "default": CORE_LAYERS,
        "help": "layers or models; NAME+ adds its core dependents, and NAME++ all of them",
    },
    "full-refresh": {
        "action": "store_true",
        "help": "rebuild feature tables instead of extending",
    },
    "strict": {
        "action": "store_true",
        "help": "hold back whatever depends on a failed check",
    },
    "lookback-days": {
        "type": int,
        "default": LOOKBACK_DAYS,
        "help": "days in which touches count",
    },
    "clean-tags": {
        "action": "store_true",
        "help": "trim and lower-case source and medium",
    },
    "social-ads": {
        "action": "store_true",
        "help": "load and include LinkedIn and Meta",
    },
    "dedupe-persons": {"action": "store_true", "help": "keep one person per email"},
    "status-as-of": {
        "action": "store_true",
        "help": "give features the status of their date",
    },
    "person-versions": {
        "action": "store_true",
        "help": "snapshot persons and keep their versions",
    },
    "states-from-edits": {
        "action": "store_true",
        "help": "take persons as at the run time",
    },
    "destination": {"help": "folder in which each table gets a plain Parquet folder"},
    "until": {"type": date.fromisoformat, "help": "last date to learn from"},
    "tables": {
        "nargs": "+",
        "choices": _INCREMENTAL_TABLES,
        "default": _INCREMENTAL_TABLES,
        "help": "default: all",
    },
    "files-per-batch": {
        "type": int,
        "default": FILES_PER_BATCH,
        "help": "most files in a batch",
    },
    "name": {"help": "name of the model, table or query"},
    "column": {"help": "the checked column, as the check report writes it"},
    "statement": {"help": "a Spark SQL query"},
    "table": {"choices": WEEKLY_MODELS, "default": catalog.PERSON_FEATURES.name},
    "since": {"type": date.fromisoformat, "help": "first date to recompute or score"},
    "from-edits": {"action": "store_true", "help": "take the states from the edit log"},
    "job": {"choices": STREAM_JOBS},
    "every": {
        "help": "keep running at this interval, such as '5 minutes'; default: until drained"
    },
    "rows": {"type": int, "default": PREVIEW_ROWS, "help": "rows to show"},
    "output": {
        "help": "new folder for the whole result as Parquet, instead of showing rows"
    },
}

Command = Callable[[SparkSession, Namespace], bool | None]
_COMMANDS: list[tuple[Command, Sequence[str], Sequence[str]]] = []


def _register_command(needs: str = "", takes: str = "") -> Callable[[Command], Command]:
    """Register a subcommand with its required (``needs``) and optional (``takes``) options.

    A handler signals failure by returning False.
    """

    def decorator(handler: Command) -> Command:
        _COMMANDS.append((handler, needs.split(), takes.split()))
        return handler

    return decorator


def _get_raw_source(spark: SparkSession, options: Namespace) -> RawSource:
    if options.source:
        return parquet_source(spark, options.source)
    if not options.target:
        raise BadArgument(
            "give --source, or a --target into which extracts were loaded"
        )
    return warehouse_source(Warehouse(spark, options.target))


def _get_model_options(options: Namespace) -> Options:
    return Options(
        **{option.name: getattr(options, option.name) for option in fields(Options)}
    )


def _load_models(spark: SparkSession, options: Namespace) -> Models:
    """Load the models, reading those materialized in the target and computing the rest."""
    warehouse = Warehouse(spark, options.target)
    existing_tables = [
        name
        for name, step in MATERIALIZED_STEPS.items()
        if warehouse.table(step.spec).exists()
    ]
    raw = _get_raw_source(spark, options)
    build_options = _get_model_options(options)
    return Build(raw, warehouse, options.run_time, options=build_options).models(
        existing_tables
    )


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _report_result(result: BuildResult) -> bool:
    for check in result.checks:
        if check.status != PASS:
            column = f"{check.table_name}.{check.column_name}"
            print(
                f"{check.status}: {check.check_type} on {column}, {check.failures} failures"
            )
    for name in result.blocked:
        print(f"held back: {name}")
    status = "passed" if result.passed else "failed"
    print(
        f"{len(result.written)} tables written, {len(result.checks)} checks run: {status}"
    )
    return result.passed


@_register_command(needs="files target")
def _load_extracts(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the raw tables with the nine CSV extracts."""
    load_extracts(options.files, Warehouse(spark, options.target))


@_register_command(needs="files target")
def _load_web_exports(spark: SparkSession, options: Namespace) -> None:
    """Incrementally load new JSON Lines web exports."""
    load_web_exports(options.files, Warehouse(spark, options.target))


@_register_command(needs="source target")
def _load_social_feeds(spark: SparkSession, options: Namespace) -> None:
    """Quarantine invalid social ad records and merge valid ones into their tables."""
    load_social_feeds(
        _get_raw_source(spark, options)("social_ad_feed"),
        Warehouse(spark, options.target),
    )


@_register_command(takes="source target run-time")
def _freshness(spark: SparkSession, options: Namespace) -> bool:
    """Check the freshness of each source without building anything."""
    results = check_freshness(
        _get_raw_source(spark, options), options.run_time
    ).collect()
    for result in results:
        print(f"{result.status}: {result.table_name}, newest record {result.newest_at}")
    return all(result.status != ERROR for result in results)


@_register_command(
    needs="target", takes=f"source run-time select full-refresh strict {_MODEL_OPTIONS}"
)
def _build(spark: SparkSession, options: Namespace) -> bool:
    """Build and check all core tables, a layer, or a table with its dependents."""
    build = Build(
        _get_raw_source(spark, options),
        Warehouse(spark, options.target),
        options.run_time,
        full_refresh=options.full_refresh,
        strict=options.strict,
        options=_get_model_options(options),
    )
    return _report_result(build.run(*options.select))


@_register_command(
    needs="target", takes=f"source run-time select full-refresh strict {_MODEL_OPTIONS}"
)
def _daily(spark: SparkSession, options: Namespace) -> bool:
    """Run the scheduled daily build. Rerun with the same run time to resume an interrupted run."""
    result = run_daily_build(
        _get_raw_source(spark, options),
        Warehouse(spark, options.target),
        options.run_time,
        full_refresh=options.full_refresh,
        strict=options.strict,
        options=_get_model_options(options),
        selectors=options.select,
    )
    return _report_result(result)


@_register_command(needs="files target run-id", takes="run-time")
def _validate(spark: SparkSession, options: Namespace) -> bool:
    """Load extracts, build everything and run all checks in isolation from production."""
    warehouse = Warehouse(spark, options.target)
    return _report_result(
        run_validation_build(options.files, warehouse, options.run_id, options.run_time)
    )


@_register_command(needs="target", takes=f"source run-time select {_MODEL_OPTIONS}")
def _check(spark: SparkSession, options: Namespace) -> bool:
    """Run data quality checks on the materialized tables without building anything."""
    raw = _get_raw_source(spark, options)
    warehouse = Warehouse(spark, options.target)
    build = Build(raw, warehouse, options.run_time, options=_get_model_options(options))
    return _report_result(build.check(*options.select))


@_register_command(
    needs="name column", takes=f"source target run-time rows {_MODEL_OPTIONS}"
)
def _violations(spark: SparkSession, options: Namespace) -> None:
    """Show the data quality violations for one column of a table."""
    get_table = _load_models(spark, options).table
    for checks in CHECK_GROUPS.values():
        for check in checks:
            if (check.table, check.column) == (options.name, options.column):
                print(check.check_type)
                check.violations(get_table).show(options.rows, truncate=False)


@_register_command(
    needs="target since", takes=f"source run-time table {_MODEL_OPTIONS}"
)
def _restate(spark: SparkSession, options: Namespace) -> None:
    """Recompute recent weekly features to include late-arriving data."""
    table = Warehouse(spark, options.target).table(
        MATERIALIZED_STEPS[options.table].spec
    )
    restate_features(
        table, _load_models(spark, options), options.run_time, options.since
    )


@_register_command(needs="target", takes="source run-time from-edits")
def _snapshot(spark: SparkSession, options: Namespace) -> None:
    """Merge the current person snapshot into the history table and validate the result."""
    warehouse = Warehouse(spark, options.target)
    raw = _get_raw_source(spark, options)
    if options.from_edits:
        snapshot_df = get_states_known_at(raw("crm_person_change"), options.run_time)
    else:
        snapshot_df = Models(raw).merged_persons
    merge_snapshot(warehouse, snapshot_df, options.run_time)
    read_validated_history(warehouse)


@_register_command(needs="target until")
def _train(spark: SparkSession, options: Namespace) -> None:
    """Fit the lead and churn models on the stored features and outcomes."""
    train_models(Warehouse(spark, options.target), options.until)


@_register_command(needs="target", takes="run-time since")
def _score(spark: SparkSession, options: Namespace) -> None:
    """Apply the saved models to the weekly features that have not been scored yet."""
    score_new_weeks(Warehouse(spark, options.target), options.run_time, options.since)


@_register_command(needs="target destination")
def _publish(spark: SparkSession, options: Namespace) -> None:
    """Export the built tables as plain Parquet directories."""
    for name in publish_tables(Warehouse(spark, options.target), options.destination):
        print(f"published {name}")


@_register_command(needs="source target", takes="run-time rows output")
def _monitor(spark: SparkSession, options: Namespace) -> None:
    """Run the monitors, update the incident log and show the latest incidents."""
    incidents_df = log_incidents(
        _get_raw_source(spark, options),
        Warehouse(spark, options.target),
        options.run_time,
    )
    _write_or_show(
        incidents_df.orderBy(incidents_df.incident_date.desc(), "severity"), options
    )


@_register_command(
    needs="job files target",
    takes=f"source run-time every files-per-batch {_MODEL_OPTIONS}",
)
def _stream(spark: SparkSession, options: Namespace) -> None:
    """Stream incoming raw Parquet files into a live table."""
    warehouse = Warehouse(spark, options.target)
    models = _load_models(spark, options)
    trigger_args = (options.every, options.files_per_batch)
    start_job(
        options.job, options.files, models, warehouse, *trigger_args
    ).awaitTermination()


@_register_command(needs="name", takes=f"source target run-time rows {_MODEL_OPTIONS}")
def _preview(spark: SparkSession, options: Namespace) -> None:
    """Show the first rows of any view or table without materializing it."""
    _load_models(spark, options).preview(options.name, options.rows).show(
        options.rows, truncate=False
    )


@_register_command(
    needs="statement", takes=f"source target run-time rows output {_MODEL_OPTIONS}"
)
def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run SQL over the staging and intermediate views and the materialized tables."""
    models = _load_models(spark, options)
    intermediate_views = [step.name for step in STEPS if step.layer == "intermediate"]
    models.publish_views([*STAGING_VIEWS, *intermediate_views, *models.stored])
    _write_or_show(spark.sql(options.statement), options)


@_register_command(needs="name source", takes="target rows output")
def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on the raw tables. Tables it writes persist only with --target."""
    query = queries.find(options.name)
    kwargs = {"target": options.target} if options.target else {}
    if kwargs.keys() - signature(query).parameters.keys():
        raise BadArgument(f"{options.name} stores nothing, so it takes no --target")
    _write_or_show(query(spark, options.source, **kwargs), options)


@_register_command(needs="target", takes="tables")
def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact small files in incremental tables. Their writers must be stopped first."""
    for name in options.tables:
        Warehouse(spark, options.target).table(_INCREMENTAL_TABLES[name]).compact()


@_register_command(needs="target")
def _unused_folders(spark: SparkSession, options: Namespace) -> None:
    """List data directories no longer referenced by any table, for a retention job."""
    for folder in Warehouse(spark, options.target).unused_folders():
        print(folder)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("dealtrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, required, optional in _COMMANDS:
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    try:
        return 1 if options.run(spark or start_session(), options) is False else 0
    except Refusal as error:
        print(f"dealtrail: {error}", file=sys.stderr)
        return 2
