"""Web traffic metrics per channel, including anonymous visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtrail.functions.aggregates import sum_or_zero
from dealtrail.functions.joins import skew_join
from dealtrail.functions.text import channel_id
from dealtrail.functions.times import to_calendar_date
from dealtrail.operators.channels import with_channel, with_channel_labels
from dealtrail.operators.identity import COOKIE_ID_COLUMN

# A sketch of 2^14 registers takes 16 KB and has a standard error of 0.8%.
HLL_PRECISION = 14


def aggregate_channel_traffic(
    sessions: DataFrame, identity_map: DataFrame, channel_labels: DataFrame
) -> DataFrame:
    """Count sessions, visitors and conversions by each session's entry channel and campaign tag."""
    visitors = (
        sessions.filter(F.isnotnull(COOKIE_ID_COLUMN))
        .groupBy(
            channel_id().alias("channel_id"),
            F.expr("lower(if(utm_campaign <> '', utm_campaign, NULL)) AS campaign_tag"),
            COOKIE_ID_COLUMN,
        )
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("has_conversion").alias("conversions"),
            F.sum("page_view_count").alias("page_views"),
        )
    )
    identified_cookies = identity_map.filter("person_id IS NOT NULL").selectExpr(
        COOKIE_ID_COLUMN, "true AS is_known"
    )
    totals = (
        skew_join(visitors, identified_cookies.distinct(), COOKIE_ID_COLUMN)
        .groupBy("channel_id", "campaign_tag")
        .agg(
            F.sum("sessions").alias("session_count"),
            sum_or_zero(F.when(F.col("is_known"), F.col("sessions"))).alias(
                "known_sessions"
            ),
            F.sum("conversions").alias("converting_sessions"),
            F.count("*").alias("visitor_count"),
            F.sum("page_views").alias("page_view_count"),
        )
    )
    return with_channel_labels(totals, channel_labels).selectExpr(
        "channel_id",
        "campaign_tag",
        "channel_name",
        "session_count",
        "known_sessions",
        "session_count - known_sessions AS anonymous_sessions",
        "converting_sessions",
        "visitor_count",
        "page_view_count",
        "converting_sessions / session_count AS conversion_rate",
    )


def estimate_channel_reach(
    events: DataFrame, hll_precision: int = HLL_PRECISION
) -> DataFrame:
    """Estimate distinct visitors per channel and month, with totals labelled ``all``.

    Only HyperLogLog sketches are shuffled, and the totals are unions of the monthly sketches.
    """
    monthly_sketches = (
        with_channel(events.filter(F.isnotnull(COOKIE_ID_COLUMN)))
        .groupBy(
            "channel_name",
            F.trunc(to_calendar_date("event_at"), "month").alias("month"),
        )
        .agg(
            F.count("*").alias("events"),
            # Hash first because the sketch ignores empty strings, which are valid cookie ids.
            F.hll_sketch_agg(F.xxhash64(COOKIE_ID_COLUMN), hll_precision).alias(
                "sketch"
            ),
        )
    )
    totals = monthly_sketches.cube("channel_name", "month").agg(
        F.sum("events").alias("event_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitor_estimate"),
    )
    return totals.selectExpr(
        "coalesce(channel_name, 'all') AS channel_name",
        "coalesce(substring_index(CAST(month AS string), '-', 2), 'all') AS period",
        "event_count",
        "visitor_estimate",
    )
