"""Build the stored tables in dependency order, run data quality checks and record the results."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from dealtrail.errors import BadArgument
from dealtrail.functions.concurrency import run_concurrently
from dealtrail.functions.frames import create_literal_df
from dealtrail.functions.times import timestamp_literal
from dealtrail.operators.history import build_versioned_persons
from dealtrail.plans import catalog
from dealtrail.plans.feature_tables import WEEKLY_MODELS, append_feature_weeks
from dealtrail.plans.lineage import (
    CORE_LAYERS,
    STAGES,
    MATERIALIZED_STEPS,
    Step,
    select_steps,
)
from dealtrail.plans.models import STAGING_VIEWS, Models
from dealtrail.plans.options import Options
from dealtrail.plans.snapshots import merge_snapshot
from dealtrail.plans.social_ads import FEED_TABLES, load_social_feeds
from dealtrail.quality.checks import ERROR, REPORT_SCHEMA, Check, build_quality_report
from dealtrail.quality.declared import CHECK_GROUPS, accepting_social_ads
from dealtrail.quality.freshness import check_freshness
from dealtrail.sources.extracts import load_extracts
from dealtrail.sources.raw import RawSource
from dealtrail.sources.scratch import scratch_scope
from dealtrail.sources.tables import CommitMetadata, StoredTable, Warehouse

logger = logging.getLogger(__name__)

LOADED_AT = "loaded_at"


class CheckResult(NamedTuple):
    """The result of one data quality check."""

    check_group: str
    table_name: str
    check_type: str
    column_name: str
    failures: int
    status: str


@dataclass
class BuildResult:
    """A build's written and blocked tables, and its check results."""

    written: list[str] = field(default_factory=list)
    blocked: list[str] = field(default_factory=list)
    checks: list[CheckResult] = field(default_factory=list)

    @property
    def failed_tables(self) -> set[str]:
        """The tables and views that have a check with error status."""
        return {check.table_name for check in self.checks if check.status == ERROR}

    @property
    def passed(self) -> bool:
        """Whether no check has error status. Warnings do not fail the build."""
        return not self.failed_tables


def build_run_metadata(
    run_time: datetime, options: Options = Options(), full_refresh: bool = False
) -> CommitMetadata:
    """Return the commit metadata that identifies the run writing a table."""
    return {
        "run": run_time.isoformat(),
        "options": repr(options),
        "full_refresh": full_refresh,
    }


def overwrite_table(
    table: StoredTable,
    df: DataFrame,
    run_time: datetime,
    progress: CommitMetadata | None = None,
    check: Callable[[DataFrame], None] | None = None,
) -> None:
    """Overwrite a unified or mart table, setting ``loaded_at`` to the run time."""
    table.replace(
        df.withColumn(LOADED_AT, timestamp_literal(run_time)), progress, check
    )


@dataclass(frozen=True)
class Build:
    """A single build run from ``raw`` tables into a ``warehouse``, as of ``run_time``.

    ``full_refresh`` also rebuilds the feature tables instead of appending to them. With ``strict``,
    a check error blocks every downstream table; otherwise failures are only recorded. With
    ``resume``, tables already written for this run time are skipped, so an interrupted run
    continues where it stopped. Published view names are prefixed with ``view_prefix``.
    """

    raw: RawSource
    warehouse: Warehouse
    run_time: datetime
    full_refresh: bool = False
    strict: bool = False
    resume: bool = False
    options: Options = Options()
    view_prefix: str = ""

    def run(self, *selectors: str, check: bool = True) -> BuildResult:
        """Build the selected layers or tables (see ``select_steps``), by default the core layers.

        Unselected tables are read from the warehouse and never rewritten.
        """
        selected = select_steps(selectors or CORE_LAYERS)
        self._require_inputs(selected)
        if self.options.social_ads:
            load_social_feeds(self.raw("social_ad_feed"), self.warehouse)
        views = [step.name for step in selected if step.layer == "intermediate"]
        self.models().publish_views([*STAGING_VIEWS, *views], self.view_prefix)
        result, unchecked = BuildResult(), []
        for stage in STAGES:
            blocked_or_failed = {*result.blocked, *result.failed_tables}
            steps = [step for step in stage if step in selected]
            ready = [step for step in steps if blocked_or_failed.isdisjoint(step.needs)]
            result.blocked += [step.name for step in steps if step not in ready]
            pending = [step for step in ready if step.spec and not self._is_done(step)]
            run_concurrently(
                self.warehouse.spark, lambda step: self._write(step, selected), pending
            )
            result.written += [step.name for step in pending]
            unchecked += [step.name for step in ready]
            if check and (self.strict or stage is STAGES[-1]):
                result.checks += self._run_checks(unchecked, result.blocked)
                unchecked = []
        self._record(result.checks)
        return result

    def check(self, *selectors: str) -> BuildResult:
        """Run checks on the stored tables and record the results, without building anything."""
        table_names = [step.name for step in select_steps(selectors or CORE_LAYERS)]
        result = BuildResult(checks=self._run_checks(table_names))
        self._record(result.checks)
        return result

    def models(
        self, input_names: Iterable[str] = (), rebuilt_steps: Collection[Step] = ()
    ) -> Models:
        """Create the models, reading materialized tables in ``input_names`` from the warehouse."""
        tables = [
            self.warehouse.built(MATERIALIZED_STEPS[name].spec)
            for name in MATERIALIZED_STEPS.keys() & set(input_names)
        ]
        if self.options.social_ads:
            tables += map(self.warehouse.built, FEED_TABLES.values())
        in_sync = all(
            MATERIALIZED_STEPS[spec.name] in rebuilt_steps
            for spec in (catalog.PERSONS, catalog.TOUCHPOINTS)
        )
        return Models(
            self.raw,
            self.run_time.date(),
            stored={table.spec.name: table.read().drop(LOADED_AT) for table in tables},
            touches_are_current=in_sync and not self.options.person_versions,
            edits_until=self.run_time,
            **asdict(self.options),
        )

    def has_written(self, table_name: str) -> bool:
        """Return whether a table was last committed with this run's time and options."""
        expected_metadata = (
            build_run_metadata(self.run_time, self.options, full_refresh)
            for full_refresh in (False, True)
        )
        return (
            self.warehouse.table(MATERIALIZED_STEPS[table_name].spec).progress()
            in expected_metadata
        )

    @property
    def _progress(self) -> CommitMetadata:
        return build_run_metadata(self.run_time, self.options, self.full_refresh)

    def _require_inputs(self, selected: Sequence[Step]) -> None:
        dependencies = {name for step in selected for name in step.needs}
        for name in sorted(
            MATERIALIZED_STEPS.keys() & dependencies - {step.name for step in selected}
        ):
            self.warehouse.built(MATERIALIZED_STEPS[name].spec)

    def _is_done(self, step: Step) -> bool:
        return (
            self.resume and self.warehouse.table(step.spec).progress() == self._progress
        )

    def _write(self, step: Step, selected: Collection[Step]) -> None:
        table = self.warehouse.table(step.spec)
        models = self.models(step.needs, selected)
        with scratch_scope(self.warehouse.spark):
            if step.name in WEEKLY_MODELS:
                append_feature_weeks(
                    table, models, self.run_time, self.full_refresh, self._progress
                )
            elif step.spec == catalog.PERSONS and self.options.person_versions:
                merge_snapshot(self.warehouse, models.merged_persons, self.run_time)
                history = self.warehouse.table(catalog.PERSON_HISTORY).read()
                versions = build_versioned_persons(
                    history, models.merged_persons, table.read()
                )
                overwrite_table(table, versions, self.run_time, self._progress)
            else:
                overwrite_table(
                    table, models.table(step.name), self.run_time, self._progress
                )
        logger.info("wrote %s", step.name)

    def _run_checks(
        self, table_names: Collection[str], blocked: Collection[str] = ()
    ) -> list[CheckResult]:
        def is_applicable(check: Check) -> bool:
            return check.table in table_names and all(
                table not in blocked for table in check.tables
            )

        def run_group(group: str) -> list[CheckResult]:
            checks = list(filter(is_applicable, CHECK_GROUPS[group]))
            if not checks:
                return []
            if self.options.social_ads:
                checks = list(map(accepting_social_ads, checks))
            models = self.models(table for check in checks for table in check.tables)
            with scratch_scope(self.warehouse.spark):
                report = build_quality_report(
                    self.warehouse.spark, checks, models.table
                ).collect()
            return sorted(CheckResult(group, *row) for row in report)

        group_results = run_concurrently(self.warehouse.spark, run_group, CHECK_GROUPS)
        return [result for results in group_results for result in results]

    def _record(self, results: Sequence[CheckResult]) -> None:
        if results:
            schema = f"check_group string, {REPORT_SCHEMA}"
            results_df = create_literal_df(self.warehouse.spark, results, schema)
            timestamped_df = results_df.withColumn(
                "run_at", timestamp_literal(self.run_time)
            )
            self.warehouse.table(catalog.CHECK_RESULTS).upsert(timestamped_df)


def run_daily_build(
    raw: RawSource,
    warehouse: Warehouse,
    run_time: datetime,
    full_refresh: bool = False,
    strict: bool = False,
    options: Options = Options(),
    selectors: Sequence[str] = CORE_LAYERS,
) -> BuildResult:
    """Run the scheduled job: record source freshness, then build and check the tables.

    Rerunning an interrupted job with the same ``run_time`` writes only the remaining tables.
    """
    freshness = check_freshness(raw, run_time).withColumn(
        "run_at", timestamp_literal(run_time)
    )
    warehouse.table(catalog.FRESHNESS_RESULTS).upsert(freshness)
    build = Build(
        raw, warehouse, run_time, full_refresh, strict, resume=True, options=options
    )
    return build.run(*selectors)


def get_validation_warehouse(warehouse: Warehouse, run_id: str) -> Warehouse:
    """Return an isolated warehouse for a validation run, in a subdirectory of ``warehouse``."""
    if not re.fullmatch(r"[A-Za-z0-9_-]+", run_id):
        raise BadArgument(
            f"a run id may hold only letters, digits, '_' and '-', not {run_id!r}"
        )
    return Warehouse(warehouse.spark, f"{warehouse.root}/validation_{run_id}")


def run_validation_build(
    extracts_dir: str, warehouse: Warehouse, run_id: str, run_time: datetime
) -> BuildResult:
    """Validate a change end to end: load CSV extracts, then build and check the core layers.

    Tables are written to the warehouse from ``get_validation_warehouse`` and view names include
    the run ID, so production is unaffected.
    """
    validation_warehouse = get_validation_warehouse(warehouse, run_id)
    prefix = f"validation_{run_id}_"
    with scratch_scope(warehouse.spark):
        raw = load_extracts(extracts_dir, validation_warehouse)
    return Build(
        raw, validation_warehouse, run_time, full_refresh=True, view_prefix=prefix
    ).run()
