"""Marketing channels derived from the UTM source and medium of web events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtrail.functions.aggregates import keep_last
from dealtrail.functions.frames import create_literal_df
from dealtrail.functions.joins import skew_join
from dealtrail.functions.text import channel_id, surrogate_key

# Channel name and group by medium (exact match), followed by the fallbacks.
CHANNEL_BY_MEDIUM = {
    "cpc": ("Paid Search", "Paid"),
    "ppc": ("Paid Search", "Paid"),
    "paid_social": ("Paid Social", "Paid"),
    "email": ("Email", "Owned"),
    "organic": ("Organic Search", "Earned"),
    "referral": ("Referral", "Earned"),
    "social": ("Organic Social", "Earned"),
}
UNTAGGED_CHANNEL = ("Direct", "Direct")
OTHER_CHANNEL = ("Other", "Earned")

# Placeholders that tracking tools write when a UTM tag has no value.
TAG_PLACEHOLDERS = ("", "none", "(not set)")

_UTM_COLUMNS = ("utm_source", "utm_medium")


def with_channel(df: DataFrame) -> DataFrame:
    """Add ``channel_name`` and ``channel_group`` based on each row's own UTM source and medium."""

    def build_label_expr(index: int) -> Column:
        case_expr = F.when(F.coalesce(*_UTM_COLUMNS).isNull(), UNTAGGED_CHANNEL[index])
        for medium, labels in CHANNEL_BY_MEDIUM.items():
            case_expr = case_expr.when(
                F.expr(f"utm_medium = '{medium}'"), labels[index]
            )
        return case_expr.otherwise(OTHER_CHANNEL[index])

    return df.withColumns(
        {"channel_name": build_label_expr(0), "channel_group": build_label_expr(1)}
    )


def build_channels(events: DataFrame) -> DataFrame:
    """Build one row per distinct source and medium. Direct is always included for CRM touches."""
    tagged = events.select(*_UTM_COLUMNS).dropna("all").distinct()
    schema = "utm_source string, utm_medium string"
    direct = create_literal_df(events.sparkSession, [(None, None)], schema)
    return with_channel(tagged.unionByName(direct)).select(
        surrogate_key(*_UTM_COLUMNS).alias("channel_key"),
        channel_id().alias("channel_id"),
        "channel_name",
        *_UTM_COLUMNS,
        "channel_group",
    )


def channel_labels(channels: DataFrame) -> DataFrame:
    """Return one name and group per ``channel_id``. Tags that differ only in case share an id."""
    deduplicated = keep_last(
        channels.drop("channel_key"), ["channel_id"], ["utm_medium", "utm_source"]
    )
    return deduplicated.select("channel_id", "channel_name", "channel_group")


def with_channel_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the channel name and group from ``channel_labels``, joining on ``channel_id``."""
    return skew_join(df, labels, "channel_id")


def normalize_utm_tags(events: DataFrame) -> DataFrame:
    """Trim and lower-case source and medium, and replace placeholders with null."""
    cleaned = {tag: F.lower(F.trim(tag)) for tag in _UTM_COLUMNS}
    return events.withColumns(
        {
            tag: F.when(~value.isin(*TAG_PLACEHOLDERS), value)
            for tag, value in cleaned.items()
        }
    )
