"""Surrogate keys and string normalization for matching emails, campaigns and channels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders for null values in surrogate keys and channel ids.
NULL_KEY_PLACEHOLDER = "__null__"
NULL_CHANNEL_PLACEHOLDER = "none"


def surrogate_key(*cols: Column | str) -> Column:
    """Build a deterministic key: the hex MD5 of the string columns joined by ``-``."""
    return F.md5(
        F.concat_ws(
            "-", *(F.coalesce(col, F.lit(NULL_KEY_PLACEHOLDER)) for col in cols)
        )
    )


def normalize_email(email: Column | str) -> Column:
    """Lowercase an email and trim surrounding spaces. Tabs are preserved."""
    return F.lower(F.trim(email))


def campaign_slug(name: Column | str) -> Column:
    """Convert a campaign name to its UTM slug: lowercase, with each space replaced by ``-``."""
    return F.lower(F.replace(name, F.lit(" "), F.lit("-")))


def channel_id(
    source: Column | str = "utm_source", medium: Column | str = "utm_medium"
) -> Column:
    """Build a readable channel id from a source and medium, such as ``newsletter__email``."""
    tags = (
        F.lower(F.coalesce(tag, F.lit(NULL_CHANNEL_PLACEHOLDER)))
        for tag in (source, medium)
    )
    return F.concat_ws("__", *tags)
