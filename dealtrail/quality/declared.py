"""All data quality checks run by a build, declared separately from the models they validate."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtrail.functions.frames import union_by_name
from dealtrail.operators.touches import TOUCH_TYPES
from dealtrail.quality import rules
from dealtrail.quality.checks import (
    WARN,
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Rule,
    TableResolver,
    Unique,
    UniqueCombination,
)
from dealtrail.sources.raw import CRM, CRM_TABLES, LINKEDIN_ADS, META_ADS, SEARCH_ADS

# Lead statuses configured in the CRM.
LEAD_STATUSES = (
    "New",
    "Working",
    "Nurturing",
    "MQL",
    "Qualified",
    "Unqualified",
    "Converted",
)


def _not_null_checks(table: str, *columns: str) -> list[Check]:
    return [NotNull(table, column) for column in columns]


def _unique_key_checks(
    table: str, *columns: str, screened: bool = False
) -> list[Check]:
    check_factories = (partial(Unique, screened=screened), NotNull)
    return [factory(table, column) for column in columns for factory in check_factories]


def _grain_checks(table: str, *columns: str, screened: bool = False) -> list[Check]:
    unique_check = UniqueCombination(table, "+".join(columns), screened=screened)
    return [unique_check, *_not_null_checks(table, *columns)]


_MEMBER_RELATIONSHIP_CHECKS = (
    Relationship("crm_campaign_member", "lead_id", "crm_lead", "id"),
    Relationship("crm_campaign_member", "contact_id", "crm_contact", "id"),
)

# These use source table and column names, since failures have to be fixed at the source.
STAGING_CHECKS = (
    *(check for table in CRM_TABLES for check in _unique_key_checks(table, "id")),
    NotNull("crm_contact", "account_id", severity=WARN),
    NotNull("crm_opportunity", "account_id"),
    NotNull("crm_campaign_member", "campaign_id"),
    AcceptedValues("crm_lead", "status", LEAD_STATUSES),
    *_MEMBER_RELATIONSHIP_CHECKS,
    NotNull("search_campaign_history", "id"),
    *_not_null_checks("search_campaign_stats", "campaign_id", "report_date"),
    *_not_null_checks("web_event", "event_timestamp", "user_pseudo_id", "event_name"),
)

UNIFIED_CHECKS = (
    *_unique_key_checks("unf_account", "account_key", "account_id"),
    *_unique_key_checks("unf_person", "person_key", screened=True),
    NotNull("unf_person", "person_id"),
    UniqueCombination("unf_person", "person_id+valid_from", screened=True),
    Relationship("unf_person", "account_id", "unf_account", "account_id"),
    *_unique_key_checks("unf_opportunity", "opportunity_key", "opportunity_id"),
    NotNull("unf_opportunity", "account_id"),
    Relationship("unf_opportunity", "account_id", "unf_account", "account_id"),
    *_unique_key_checks("unf_campaign", "campaign_key"),
    *_not_null_checks("unf_campaign", "campaign_id", "platform"),
    AcceptedValues("unf_campaign", "platform", (CRM, SEARCH_ADS)),
    *_unique_key_checks("unf_channel", "channel_key", "channel_id"),
    NotNull("unf_channel", "channel_name"),
    *_unique_key_checks("unf_touchpoint", "touchpoint_key", screened=True),
    *_not_null_checks("unf_touchpoint", "person_id", "touchpoint_at"),
    AcceptedValues("unf_touchpoint", "touchpoint_type", TOUCH_TYPES, severity=WARN),
    *_unique_key_checks("unf_stage_transition", "transition_key", screened=True),
    NotNull("unf_stage_transition", "person_id"),
    UniqueCombination(
        "unf_stage_transition",
        "person_id+from_stage+to_stage+transitioned_at",
        screened=True,
    ),
    *_grain_checks("unf_daily_ad_spend", "campaign_key", "spend_date", screened=True),
    Relationship(
        "unf_daily_ad_spend",
        "campaign_key",
        "unf_campaign",
        "campaign_key",
        severity=WARN,
    ),
)

DERIVED_CHECKS = (
    *_grain_checks(
        "int_ad_platforms_unioned", "campaign_id", "platform", "report_date"
    ),
    AcceptedValues("int_ad_platforms_unioned", "platform", (SEARCH_ADS,)),
    *_grain_checks(
        "int_session_stitched", "user_pseudo_id", "ga_session_id", screened=True
    ),
    NotNull("int_session_stitched", "session_start_at"),
    *_unique_key_checks("int_identity_map", "user_pseudo_id"),
    *_unique_key_checks("int_person_merged", "person_id", "email"),
    *_grain_checks(
        "mrt_attribution", "touchpoint_key", "opportunity_id", screened=True
    ),
    NotNull("mrt_attribution", "attribution_weight"),
    *_grain_checks("feat_person_scoring", "person_id", "as_of_date", screened=True),
    NotNull("feat_person_scoring", "touchpoint_count_all"),
)

RULE_CHECKS = (
    Rule("mrt_attribution", "attribution_weight", rules.unbalanced_weights),
    Rule(
        "feat_person_scoring", "as_of_date", rules.leaked_features, ("unf_touchpoint",)
    ),
    Rule("unf_person", "valid_from+valid_to", rules.broken_versions),
)

CHECK_GROUPS = {
    "staging": STAGING_CHECKS,
    "unified": UNIFIED_CHECKS,
    "derived": DERIVED_CHECKS,
    "rules": RULE_CHECKS,
}

# Uniqueness checks that dirty source data can fail, keyed by their name in the duplicates report.
DUPLICATE_KEY_CHECKS = {
    "person_email": Unique("int_person_merged", "email"),
    "identity_cookie": Unique("int_identity_map", "user_pseudo_id"),
    "channel_id": Unique("unf_channel", "channel_id"),
    "session": UniqueCombination(
        "int_session_stitched", "user_pseudo_id+ga_session_id"
    ),
}

# Referential integrity checks, mapped back to the source tables where violations can be fixed.
SOURCE_RELATIONSHIP_CHECKS = (
    *_MEMBER_RELATIONSHIP_CHECKS,
    Relationship("crm_contact", "account_id", "crm_account", "id"),
    Relationship("crm_opportunity", "account_id", "crm_account", "id"),
    Relationship(
        "search_campaign_stats",
        "campaign_id",
        "search_campaign_history",
        "id",
        severity=WARN,
    ),
)


def accepting_social_ads(check: Check) -> Check:
    """Add LinkedIn and Meta to a platform check's accepted values; leave other checks unchanged."""
    if isinstance(check, AcceptedValues) and check.column == "platform":
        return replace(check, accepted=(*check.accepted, LINKEDIN_ADS, META_ADS))
    return check


def find_duplicate_keys(tables: TableResolver) -> DataFrame:
    """Return a report of duplicate emails, cookies, channel IDs and sessions."""
    reports = []
    for name, check in DUPLICATE_KEY_CHECKS.items():
        renames = dict(zip(check.column.split("+"), ("key_value", "second_value")))
        duplicates = check.violations(tables).withColumnsRenamed(renames)
        reports.append(duplicates.withColumn("check_name", F.lit(name)))
    return union_by_name(reports).select(
        "check_name", "key_value", "second_value", "row_count"
    )


def find_orphan_keys(tables: TableResolver) -> DataFrame:
    """Return a report of foreign keys whose parent record is missing or soft-deleted."""
    return union_by_name(
        check.missing_values(tables).selectExpr(
            f"'{check.table}' AS table_name",
            f"'{check.column}' AS column_name",
            f"CAST({check.column} AS string) AS missing_value",
            "row_count",
            f"'{check.severity}' AS severity",
        )
        for check in SOURCE_RELATIONSHIP_CHECKS
    )
