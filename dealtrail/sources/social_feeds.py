"""Validate and parse the comma-separated feeds from the two social-ad platforms."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtrail.functions.concurrency import run_concurrently
from dealtrail.sources.raw import RAW_SCHEMAS
from dealtrail.sources.scratch import materialize
from dealtrail.sources.specs import TableSpec
from dealtrail.sources.tables import Warehouse

TEXT = "string"
INTEGER = "bigint"
DECIMAL = "decimal(18,6)"
DATE = "date"
TIME = "timestamp_ntz"


class FeedField(NamedTuple):
    """A field in a feed's schema. Key fields must not be empty."""

    name: str
    type: str = TEXT
    is_key: bool = False


# The fields of each feed, in the order they appear in a line.
FIELDS_BY_FEED = {
    "linkedin_history": (
        FeedField("id", INTEGER, is_key=True),
        FeedField("last_modified_time", TIME, is_key=True),
        FeedField("account_id", INTEGER),
        FeedField("name"),
        FeedField("status"),
        FeedField("objective_type"),
        FeedField("daily_budget_amount", DECIMAL),
        FeedField("daily_budget_currency_code"),
        FeedField("cost_type"),
    ),
    "linkedin_daily": (
        FeedField("campaign_id", INTEGER, is_key=True),
        FeedField("day", DATE, is_key=True),
        FeedField("clicks", INTEGER),
        FeedField("impressions", INTEGER),
        FeedField("cost_in_local_currency", DECIMAL),
        FeedField("cost_in_usd", DECIMAL),
        FeedField("external_website_conversions", INTEGER),
        FeedField("one_click_leads", INTEGER),
    ),
    "meta_history": (
        FeedField("id", INTEGER, is_key=True),
        FeedField("account_id", INTEGER),
        FeedField("name"),
        FeedField("status"),
        FeedField("daily_budget", DECIMAL),
        FeedField("lifetime_budget", DECIMAL),
        FeedField("start_time", TIME),
        FeedField("stop_time", TIME),
        FeedField("updated_time", TIME, is_key=True),
        FeedField("created_time", TIME),
    ),
    "meta_ad_daily": (
        FeedField("ad_id", INTEGER, is_key=True),
        FeedField("account_id", INTEGER),
        FeedField("ad_name"),
        FeedField("adset_id", INTEGER),
        FeedField("adset_name"),
        FeedField("campaign_id", INTEGER),
        FeedField("date", DATE, is_key=True),
        FeedField("impressions", INTEGER),
        FeedField("inline_link_clicks", INTEGER),
        FeedField("spend", DECIMAL),
        FeedField("reach", INTEGER),
        FeedField("frequency", DECIMAL),
    ),
}

# Accepted string formats for each type. These are stricter than Spark's casts.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PATTERN_BY_TYPE = {
    INTEGER: r"-?[0-9]{1,18}",
    DECIMAL: r"-?[0-9]{1,12}(\.[0-9]{1,6})?",
    DATE: _DATE_PATTERN,
    TIME: _DATE_PATTERN + r"T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}

# Ingestion metadata for parsed rows. In this sort order, later lines supersede earlier ones.
DELIVERY_ORDER = ("synced_at", "file_name", "line_number")
DELIVERY_COLUMNS = "synced_at timestamp_ntz, file_name string, line_number bigint"

QUARANTINE = TableSpec(
    "quarantine_social_ad_feed",
    f"{RAW_SCHEMAS['social_ad_feed']}, verdict string, bad_field string",
    key=("file_name", "line_number"),
)


def get_staged_table_spec(feed: str) -> TableSpec:
    """Return the spec of the staging table for a feed's valid lines."""
    columns = ", ".join(f"{field.name} {field.type}" for field in FIELDS_BY_FEED[feed])
    return TableSpec(f"stg_{feed}", f"{columns}, {DELIVERY_COLUMNS}")


def _get_feed_fields() -> Column:
    """Return the fields of the row's feed as an array of structs, or null for an unknown feed."""
    when_clauses = []
    for feed, fields in FIELDS_BY_FEED.items():
        structs = (
            f"named_struct('name', '{name}', 'type', '{data_type}', 'is_key', {is_key})"
            for name, data_type, is_key in fields
        )
        when_clauses.append(f"WHEN '{feed}' THEN array({', '.join(structs)})")
    return F.expr(f"CASE feed {' '.join(when_clauses)} END")


def _is_malformed(value: Column, field: Column) -> Column:
    is_valid = F.when(value == "", True)
    for data_type, pattern in _PATTERN_BY_TYPE.items():
        is_well_formed = (
            value.rlike(rf"\A{pattern}\z") & value.try_cast(data_type).isNotNull()
        )
        is_valid = is_valid.when(field["type"] == data_type, is_well_formed)
    return ~is_valid.otherwise(True)


def _is_missing_key(value: Column, field: Column) -> Column:
    return field["is_key"] & (value == "")


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's validation ``verdict`` and, for field errors, the first ``bad_field``."""
    feed_fields = _get_feed_fields()
    values = F.split("line_text", ",")

    def find_first_field(predicate) -> Column:
        position = F.array_position(F.zip_with(values, feed_fields, predicate), True)
        return F.get(feed_fields, position.cast("int") - 1)["name"]

    line_error = (
        F.when(feed_fields.isNull(), "unknown_feed")
        .when(F.coalesce("line_text", F.lit("")) == "", "empty")
        .when(F.size(values) != F.size(feed_fields), "field_count")
    )
    malformed_field = find_first_field(_is_malformed)
    missing_key_field = find_first_field(_is_missing_key)
    field_error = F.when(malformed_field.isNotNull(), "bad_value").when(
        missing_key_field.isNotNull(), "missing_key"
    )
    return lines_df.withColumns(
        {
            "verdict": F.coalesce(line_error, field_error, F.lit("ok")),
            "bad_field": F.when(
                line_error.isNull(), F.coalesce(malformed_field, missing_key_field)
            ),
        }
    )


def parse_valid_lines(validated_df: DataFrame, feed: str) -> DataFrame:
    """Parse a feed's valid lines into typed columns, followed by the ``DELIVERY_ORDER`` columns."""
    field_exprs = (
        f"try_cast(nullif(get(fields, {position}), '') AS {field.type}) AS {field.name}"
        for position, field in enumerate(FIELDS_BY_FEED[feed])
    )
    return (
        validated_df.filter((F.col("feed") == feed) & (F.col("verdict") == "ok"))
        .withColumn("fields", F.split("line_text", ","))
        .selectExpr(*field_exprs, *DELIVERY_ORDER)
    )


def stage_feeds(lines_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write valid lines to four typed staging tables and invalid lines to the quarantine table.

    Return all lines with their validation results. Redelivered lines are deduplicated, and invalid
    lines never fail the job.
    """
    validated_df = materialize(validate_lines(lines_df.distinct()), "validated-lines")
    outputs = {
        get_staged_table_spec(feed): parse_valid_lines(validated_df, feed)
        for feed in FIELDS_BY_FEED
    }
    outputs[QUARANTINE] = validated_df.filter("verdict <> 'ok'")
    run_concurrently(
        warehouse.spark,
        lambda spec: warehouse.table(spec).replace(outputs[spec]),
        outputs,
    )
    return validated_df
