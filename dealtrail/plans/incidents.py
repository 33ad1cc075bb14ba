"""Log the incidents that monitors detect after a run, with a severity and response deadline."""

from __future__ import annotations

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtrail.functions.concurrency import run_concurrently
from dealtrail.functions.frames import union_by_name
from dealtrail.functions.times import timestamp_literal
from dealtrail.plans import catalog
from dealtrail.plans.build import Build
from dealtrail.plans.models import Models
from dealtrail.quality import monitors
from dealtrail.quality.checks import (
    PASS,
    NotNull,
    Relationship,
    Unique,
    UniqueCombination,
    build_quality_report,
)
from dealtrail.quality.declared import UNIFIED_CHECKS
from dealtrail.quality.freshness import check_freshness
from dealtrail.quality.rules import leaked_features
from dealtrail.sources.raw import RawSource
from dealtrail.sources.scratch import materialize, scratch_scope
from dealtrail.sources.tables import Warehouse


class Severity(NamedTuple):
    """An incident severity level and its response time SLA."""

    name: str
    response_time: timedelta


WRONG_DATA = Severity("P1", timedelta(hours=1))
MISSING_DATA = Severity("P2", timedelta(hours=4))
HIGH_COST = Severity("P3", timedelta(hours=24))

_SUBJECT_EXPR = "table_name || '.' || column_name AS subject"


def log_incidents(
    raw: RawSource, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Run all monitors on the stored tables and their sources, and return the full incident log.

    Only new incidents are appended; existing ones keep their original row and deadline.
    """
    monitored_tables = {
        catalog.PERSON_FEATURES.name,
        *(check.table for check in UNIFIED_CHECKS),
    }
    models = Build(raw, warehouse, run_time).models(monitored_tables)
    incident_table = warehouse.table(catalog.INCIDENTS)

    def run_monitor(name: str) -> DataFrame:
        monitor_fn, severity = _MONITORS[name]
        findings = monitor_fn(models, run_time)
        incident_date = (
            F.col("day") if "day" in findings.columns else F.lit(run_time.date())
        )
        monitor_incidents = findings.select(
            F.lit(name).alias("monitor"),
            "subject",
            incident_date.alias("incident_date"),
            F.lit(severity.name).alias("severity"),
            F.col("observed").cast("double"),
            timestamp_literal(run_time + severity.response_time).alias("respond_by"),
        )
        return materialize(monitor_incidents, name)

    with scratch_scope(warehouse.spark):
        incidents = union_by_name(
            run_concurrently(warehouse.spark, run_monitor, _MONITORS)
        )
        incident_table.append(
            incidents.join(
                incident_table.read(), list(incident_table.spec.key), "left_anti"
            )
        )
    return incident_table.read()


def _find_failed_checks(models: Models, *check_types: type) -> DataFrame:
    checks = [check for check in UNIFIED_CHECKS if isinstance(check, check_types)]
    return build_quality_report(
        models.persons.sparkSession, checks, models.table
    ).filter("failures > 0")


def _find_integrity_violations(models: Models, run_time: datetime) -> DataFrame:
    failed_checks = _find_failed_checks(models, Unique, UniqueCombination, Relationship)
    return failed_checks.selectExpr(_SUBJECT_EXPR, "failures AS observed")


def _find_feature_leakage(models: Models, run_time: datetime) -> DataFrame:
    leaked = leaked_features(models.person_features, models.timeline)
    return leaked.groupBy("failed_column").count().toDF("subject", "observed")


def _find_high_null_rates(models: Models, run_time: datetime) -> DataFrame:
    row_counts = union_by_name(
        models.table(name).selectExpr(
            f"'{name}' AS table_name", "count(*) AS row_count"
        )
        for name in dict.fromkeys(check.table for check in UNIFIED_CHECKS)
    )
    exceeds_limit = monitors.exceeds(
        F.col("failures"), monitors.NULL_RATE_LIMIT, F.col("row_count")
    )
    failed_checks = (
        _find_failed_checks(models, NotNull)
        .join(row_counts, "table_name")
        .filter(exceeds_limit)
    )
    return failed_checks.selectExpr(_SUBJECT_EXPR, "failures / row_count AS observed")


def _find_stale_sources(models: Models, run_time: datetime) -> DataFrame:
    stale_sources = check_freshness(models.raw, run_time).filter(
        F.col("status") != PASS
    )
    return stale_sources.selectExpr("table_name AS subject", "age_hours AS observed")


def _find_volume_anomalies(models: Models, run_time: datetime) -> DataFrame:
    anomalies = monitors.detect_row_count_anomalies(models.daily_volumes).filter(
        "is_anomaly"
    )
    return anomalies.selectExpr(
        "table_name AS subject", "deviation AS observed", "check_date AS day"
    )


def _find_cost_spikes(models: Models, run_time: datetime) -> DataFrame:
    spikes = monitors.detect_usage_spikes(
        models.raw("compute_usage"), run_time.date()
    ).filter("is_spike")
    return spikes.selectExpr(
        "warehouse_name AS subject", "credits_used AS observed", "usage_date AS day"
    )


_MONITORS = {
    "integrity": (_find_integrity_violations, WRONG_DATA),
    "leakage": (_find_feature_leakage, WRONG_DATA),
    "null_rate": (_find_high_null_rates, MISSING_DATA),
    "freshness": (_find_stale_sources, MISSING_DATA),
    "row_count": (_find_volume_anomalies, MISSING_DATA),
    "cost": (_find_cost_spikes, HIGH_COST),
}
