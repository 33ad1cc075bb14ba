"""Touches: the web events and campaign responses that make up each person's timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtrail.functions.aggregates import sort_key_struct
from dealtrail.functions.frames import union_by_name
from dealtrail.functions.joins import skew_join
from dealtrail.functions.running import (
    running_max,
    transform_by_key,
    total,
    with_running_aggregates,
)
from dealtrail.functions.text import campaign_slug, channel_id, surrogate_key
from dealtrail.functions.times import days_between, format_timestamp
from dealtrail.operators.identity import COOKIE_ID_COLUMN
from dealtrail.operators.sessions import CONVERSION_EVENTS, PAGE_VIEW
from dealtrail.sources.raw import CRM, WEB
from dealtrail.sources.scratch import materialize

# Maps a lowercase campaign type to the touch type of its memberships.
RESPONSE_BY_CAMPAIGN_TYPE = {"webinar": "event_attended", "email": "email_responded"}
DEFAULT_RESPONSE = "campaign_response"

WEB_TOUCH_TYPES = (PAGE_VIEW, *CONVERSION_EVENTS)
TOUCH_TYPES = (*WEB_TOUCH_TYPES, *RESPONSE_BY_CAMPAIGN_TYPE.values(), DEFAULT_RESPONSE)
TOUCH_ORDER = ("touchpoint_at", "touchpoint_key")

_TOUCH_COLUMNS = (
    "person_id",
    "touchpoint_at",
    "touchpoint_type",
    "touchpoint_source",
    "is_conversion",
    "session_id",
    "page_url",
    "utm_campaign",
    "channel_id",
    "campaign_key",
)


def build_web_touches(
    events: DataFrame, identity_map: DataFrame, campaigns: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build one touch per page view or conversion for each person linked to its cookie.

    Events from unidentified cookies yield one touch with a null person. Identification applies
    retroactively to a cookie's earlier events. ``extra_cols`` lists additional identity map columns
    to include.
    """
    touch_events = events.filter(F.col("event_name").isin(*WEB_TOUCH_TYPES))
    events_with_channel = touch_events.withColumn("channel_id", channel_id())
    # Add derived columns after the join to avoid shuffling them.
    touches = skew_join(
        events_with_channel,
        identity_map.select(COOKIE_ID_COLUMN, "person_id", *extra_cols),
        COOKIE_ID_COLUMN,
    ).withColumns(
        {
            "touchpoint_at": F.col("event_at"),
            "touchpoint_type": F.col("event_name"),
            "touchpoint_source": F.lit(WEB),
            "is_conversion": F.col("event_name") != PAGE_VIEW,
            "session_id": F.col("ga_session_id"),
            "page_url": F.col("page_location"),
            "slug": F.lower("utm_campaign"),
        }
    )
    campaign_by_slug = (
        campaigns.filter(F.col("platform") != CRM)
        .groupBy(campaign_slug("campaign_name").alias("slug"))
        .agg(F.min("campaign_key").alias("campaign_key"))
    )
    return skew_join(touches, campaign_by_slug, "slug").select(
        COOKIE_ID_COLUMN, *_TOUCH_COLUMNS, *extra_cols
    )


def crm_touches(
    members: DataFrame, leads: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Build one touch per campaign membership, whether or not the member responded.

    Converted leads are resolved to their contacts.
    """
    crm_campaigns = campaigns.filter(F.col("platform") == CRM)
    joined = skew_join(
        members, leads.select("lead_id", "converted_contact_id"), "lead_id"
    )
    joined = skew_join(
        joined,
        crm_campaigns.select("campaign_id", "campaign_key", "campaign_type"),
        "campaign_id",
    )
    touch_type_exprs = (
        F.when(F.lower("campaign_type") == campaign_type, touch_type)
        for campaign_type, touch_type in RESPONSE_BY_CAMPAIGN_TYPE.items()
    )
    null_string = F.lit(None).cast("string")
    return joined.withColumns(
        {
            "person_id": F.expr(
                "coalesce(nullif(contact_id, ''), converted_contact_id, lead_id)"
            ),
            "touchpoint_at": F.coalesce("first_responded_at", "created_at"),
            "touchpoint_type": F.coalesce(*touch_type_exprs, F.lit(DEFAULT_RESPONSE)),
            "touchpoint_source": F.lit(CRM),
            "is_conversion": F.col("has_responded"),
            "session_id": null_string,
            "page_url": null_string,
            "utm_campaign": F.col("campaign_id"),
            "channel_id": channel_id(null_string, null_string),
        }
    ).select("campaign_member_id", *_TOUCH_COLUMNS)


def union_known_person_touches(
    web: DataFrame, crm: DataFrame, persons: DataFrame
) -> DataFrame:
    """Union the web and CRM touches of known persons, with account ids, without deduplicating.

    ``web`` must include ``account_id`` and ``first_identified_at`` from the identity map, which
    avoids joining the events a second time.
    """
    crm_with_accounts = skew_join(
        crm, persons.select("person_id", "account_id"), "person_id"
    )
    identified_touches = union_by_name([web, crm_with_accounts]).filter(
        "person_id IS NOT NULL"
    )
    return identified_touches.select(
        "account_id", "first_identified_at", *_TOUCH_COLUMNS
    )


def distinct_touches(recorded: DataFrame) -> DataFrame:
    """Deduplicate recorded touches and assign each a surrogate key.

    ``known_at`` is the earliest time a web touch could be linked to its person. It is null for CRM
    touches, which are never anonymous.
    """
    null_flags = {"no_url": F.isnull("page_url"), "no_tag": F.isnull("utm_campaign")}
    recorded = recorded.withColumns(null_flags).fillna("", ["page_url", "utm_campaign"])
    key_cols = ("touchpoint_type", "page_url", "touchpoint_source", "utm_campaign")
    tiebreak_cols = (
        "campaign_key",
        "channel_id",
        "session_id",
        "is_conversion",
        "no_url",
        "no_tag",
    )
    deduplicated = (
        recorded.groupBy("touchpoint_at", "person_id", "account_id", *key_cols)
        .agg(
            F.min(sort_key_struct(tiebreak_cols)).alias("best"),
            F.min("first_identified_at").alias("known_at"),
        )
        .withColumns(
            {
                "page_url": F.expr("if(best.no_url, NULL, page_url)"),
                "utm_campaign": F.expr("if(best.no_tag, NULL, utm_campaign)"),
            }
        )
    )
    key = surrogate_key("person_id", format_timestamp("touchpoint_at"), *key_cols)
    return deduplicated.select(
        key.alias("touchpoint_key"),
        "person_id",
        "best.campaign_key",
        "best.channel_id",
        "account_id",
        "touchpoint_at",
        "touchpoint_type",
        "touchpoint_source",
        "best.is_conversion",
        "best.session_id",
        "page_url",
        "known_at",
    )


def sequence_touches(touches: DataFrame, is_partitioned: bool = False) -> DataFrame:
    """Add a per-person sequence number and the days since the previous touch."""
    aggregates = {
        "earlier": total(F.lit(1)),
        "previous_at": running_max("touchpoint_at"),
    }
    df = touches if is_partitioned else materialize(touches, "touches")
    sequenced = with_running_aggregates(
        df,
        ["person_id"],
        TOUCH_ORDER,
        aggregates,
        is_stored=not is_partitioned,
        is_gathered=is_partitioned,
    )
    return sequenced.withColumns(
        {
            "touchpoint_sequence": F.col("earlier") + 1,
            "days_since_previous_touchpoint": days_between(
                "previous_at", "touchpoint_at"
            ),
        }
    ).drop(*aggregates)


def build_timeline(recorded: DataFrame) -> DataFrame:
    """Deduplicate, sequence and cluster recorded touches by person in a single shuffle."""

    def dedupe_and_sequence(df: DataFrame, is_partitioned: bool = True) -> DataFrame:
        return sequence_touches(distinct_touches(df).drop("known_at"), is_partitioned)

    return transform_by_key(
        recorded,
        ["person_id"],
        dedupe_and_sequence,
        lambda skewed_df: dedupe_and_sequence(skewed_df, is_partitioned=False),
    )


def with_current_account(touches: DataFrame, persons: DataFrame) -> DataFrame:
    """Replace each touch's stored ``account_id`` with its person's current account id."""
    current_accounts = persons.filter("is_current").select("person_id", "account_id")
    return skew_join(touches.drop("account_id"), current_accounts, "person_id")
