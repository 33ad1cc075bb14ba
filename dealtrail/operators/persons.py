"""Unify CRM contacts and leads into one person table and estimate their lifecycle transitions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtrail.functions.aggregates import keep_first, sort_key_struct
from dealtrail.functions.frames import union_by_name
from dealtrail.functions.joins import skew_join
from dealtrail.functions.text import surrogate_key
from dealtrail.functions.times import (
    days_between,
    start_of_day,
    add_days,
    format_timestamp,
)

# The lifecycle stages, in order. NO_STAGE is a placeholder for a person who is not yet known.
NO_STAGE = "None"
NEW = "New"
MQL = "MQL"
QUALIFIED = "Qualified"


def person_key() -> Column:
    """Build the surrogate key of a person version from ``person_id`` and ``valid_from``."""
    return surrogate_key("person_id", format_timestamp("valid_from")).alias(
        "person_key"
    )


def get_latest_conversions(leads: DataFrame) -> DataFrame:
    """Return the most recently converted lead per contact; a null conversion date ranks latest."""
    conversions = leads.filter(
        "is_converted AND converted_contact_id IS NOT NULL"
    ).select(
        F.col("converted_contact_id").alias("contact_id"),
        "lead_id",
        "lead_status",
        "converted_date",
        F.coalesce(F.datediff(F.lit(date.max), "converted_date"), F.lit(-1)).alias(
            "age"
        ),
    )
    return keep_first(conversions, ["contact_id"], ["age", "lead_id"]).drop("age")


def merge_persons(contacts: DataFrame, leads: DataFrame) -> DataFrame:
    """Union contacts and unconverted leads. A contact takes the status of its originating lead."""
    enriched_contacts = contacts.join(
        get_latest_conversions(leads), "contact_id", "left"
    ).withColumns(
        {"person_id": F.col("contact_id"), "is_converted": F.isnotnull("lead_id")}
    )
    unconverted_leads = leads.filter("is_converted = false").withColumn(
        "person_id", F.col("lead_id")
    )
    return union_by_name(
        [enriched_contacts, unconverted_leads.drop("converted_date")]
    ).selectExpr(
        "person_id",
        "account_id",
        "first_name",
        "last_name",
        "email",
        "title",
        "lead_source",
        "lead_status AS person_status",
        "is_converted",
        "converted_date",
        "lead_id AS original_lead_id",
        "created_at",
        "updated_at",
        "source_system",
    )


def build_persons(merged_persons: DataFrame) -> DataFrame:
    """Build the person dimension with one current version per person, valid from creation."""
    return merged_persons.withColumnRenamed("created_at", "valid_from").select(
        person_key(),
        "person_id",
        "account_id",
        "email",
        "first_name",
        "last_name",
        "title",
        "person_status",
        "lead_source",
        "is_converted",
        F.col("converted_date").alias("converted_at"),
        "source_system",
        "valid_from",
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def estimate_stage_transitions(persons: DataFrame) -> DataFrame:
    """Estimate each person's transitions to New, MQL and Qualified, for CRMs without history.

    A converted person qualifies on the conversion date and is assumed to have become an MQL midway
    between creation and conversion. Anyone else is assumed to have held their current status since
    creation.
    """
    created_at = F.col("valid_from")
    is_converted = F.col("is_converted")
    status = F.col("person_status")
    midpoint = add_days(
        created_at, F.round(days_between(created_at, "converted_at") / 2)
    )
    transition_times = {
        (NO_STAGE, NEW): created_at,
        (NEW, MQL): F.when(is_converted, midpoint).when(
            status.isin(MQL, QUALIFIED), created_at
        ),
        (MQL, QUALIFIED): F.when(is_converted, start_of_day("converted_at")).when(
            status == QUALIFIED, created_at
        ),
    }
    candidates = [
        F.struct(
            F.lit(from_stage).alias("from_stage"),
            F.lit(to_stage).alias("to_stage"),
            transitioned_at.alias("transitioned_at"),
        )
        for (from_stage, to_stage), transitioned_at in transition_times.items()
    ]
    key = surrogate_key(
        "person_id", "from_stage", "to_stage", format_timestamp("transitioned_at")
    )
    return (
        persons.filter("is_current")
        .select("person_id", F.inline(F.array(*candidates)))
        .filter("transitioned_at IS NOT NULL")
        .select(key.alias("transition_key"), "*")
    )


def get_first_stage_entries(
    transitions: DataFrame, stage: str, output_col: str
) -> DataFrame:
    """Return the earliest entry time, as ``output_col``, for each person who reached ``stage``."""
    stage_entries = transitions.filter(F.col("to_stage") == stage)
    return stage_entries.groupBy("person_id").agg(
        F.min("transitioned_at").alias(output_col)
    )


def dedupe_by_email(merged_persons: DataFrame) -> DataFrame:
    """Map persons who share an email to one survivor, preferring contacts, then the earliest.

    The lead source comes from the earliest record of either type, since it reflects how the person
    was first acquired. Persons without an email are never merged.
    """
    records = merged_persons.selectExpr(
        "*",
        "original_lead_id <=> person_id AS is_lead",
        "if(email <> '', concat('email:', email), concat('person:', person_id)) AS human",
    )
    email_groups = records.groupBy("human").agg(
        F.min(
            sort_key_struct(["is_lead", "created_at", "person_id"], ["account_id"])
        ).alias("survivor"),
        F.min(sort_key_struct(["created_at", "person_id"], ["lead_source"])).alias(
            "earliest"
        ),
        F.count("*").alias("record_count"),
    )
    return skew_join(records, email_groups, "human").selectExpr(
        "person_id",
        "email",
        "survivor.person_id AS surviving_person_id",
        "survivor.person_id = person_id AS is_survivor",
        "survivor.account_id",
        "earliest.lead_source",
        "record_count",
    )


def get_surviving_persons(
    merged_persons: DataFrame, survivor_map: DataFrame
) -> DataFrame:
    """Return the persons retained by ``dedupe_by_email``, with the lead source it assigns."""
    survivors = survivor_map.filter("is_survivor").select("person_id", "lead_source")
    return (
        merged_persons.drop("lead_source")
        .join(survivors, "person_id")
        .select(*merged_persons.columns)
    )


def remap_to_survivor_ids(df: DataFrame, survivor_map: DataFrame) -> DataFrame:
    """Replace each ``person_id`` with its survivor's id, leaving unmapped ids unchanged."""
    id_mapping = survivor_map.filter("NOT is_survivor").select(
        "person_id", "surviving_person_id"
    )
    survivor_id = F.coalesce("surviving_person_id", "person_id")
    remapped = skew_join(df, id_mapping, "person_id").withColumn(
        "person_id", survivor_id
    )
    return remapped.select(*df.columns)
