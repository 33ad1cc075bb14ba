"""Identity resolution: match web cookies to CRM persons by submitted email address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtrail.functions.aggregates import keep_first, sort_key_struct
from dealtrail.functions.joins import skew_join
from dealtrail.functions.text import normalize_email
from dealtrail.operators.graph import find_linked_groups
from dealtrail.sources.scratch import materialize

COOKIE_ID_COLUMN = "user_pseudo_id"
# A cookie's earliest identification takes precedence, with ties broken by raw email, ascending.
IDENTIFICATION_ORDER = ("first_identified_at", "email")


def _get_identification_events(events: DataFrame) -> DataFrame:
    identified_events = events.filter("user_id IS NOT NULL AND trim(user_id) <> ''")
    return identified_events.selectExpr(
        COOKIE_ID_COLUMN, "user_id AS email", "event_at AS first_identified_at"
    )


def get_first_email_per_cookie(events: DataFrame) -> DataFrame:
    """Return the first raw email seen for each cookie, with its timestamp."""
    return keep_first(
        _get_identification_events(events), [COOKIE_ID_COLUMN], IDENTIFICATION_ORDER
    )


def match_persons(
    cookies: DataFrame, persons: DataFrame, *extra_columns: str
) -> DataFrame:
    """Left join cookies to persons on normalized email, returning one row per match.

    Unmatched cookies get a null ``person_id``. ``extra_columns`` lists other person columns to include.
    """
    person_lookup = persons.select(
        F.col("email").alias("address"), "person_id", *extra_columns
    )
    matched = skew_join(
        cookies.withColumn("address", normalize_email("email")),
        person_lookup,
        "address",
    )
    return matched.drop("address")


def resolve_identity(
    events: DataFrame, persons: DataFrame, *extra_columns: str
) -> DataFrame:
    """Map cookies to persons using only each cookie's first email, even if it matches no person."""
    return match_persons(get_first_email_per_cookie(events), persons, *extra_columns)


def earliest_claims(maps: DataFrame) -> DataFrame:
    """Merge identity maps built from subsets of events, keeping each cookie's first identification."""
    join_keys = [COOKIE_ID_COLUMN, *IDENTIFICATION_ORDER]
    first_identifications = keep_first(
        maps.select(*join_keys), [COOKIE_ID_COLUMN], IDENTIFICATION_ORDER
    )
    return skew_join(maps, first_identifications, join_keys, "left_semi").distinct()


def find_identity_conflicts(events: DataFrame) -> DataFrame:
    """Find emails that differ from a cookie's first, ignoring case and surrounding whitespace."""
    identifications = (
        _get_identification_events(events)
        .filter(F.isnotnull(COOKIE_ID_COLUMN))
        .withColumn("address", normalize_email("email"))
        .groupBy(COOKIE_ID_COLUMN, "address")
        .agg(
            F.min(sort_key_struct(IDENTIFICATION_ORDER, ["address"])).alias("claim"),
            F.count("*").alias("event_count"),
        )
    )
    first_identifications = identifications.groupBy(COOKIE_ID_COLUMN).agg(
        F.min("claim").alias("winner")
    )
    return skew_join(
        identifications,
        first_identifications,
        COOKIE_ID_COLUMN,
        "inner",
        "address <> winner.address",
    ).selectExpr(
        COOKIE_ID_COLUMN,
        "address AS losing_email",
        "winner.address AS winning_email",
        "winner.first_identified_at",
        "claim.first_identified_at AS first_seen_at",
        "event_count",
    )


def build_identity_clusters(events: DataFrame) -> DataFrame:
    """Cluster transitively linked cookies and emails, using the minimum cookie ID as ``cluster_id``."""
    identifications = _get_identification_events(events).filter(
        F.isnotnull(COOKIE_ID_COLUMN)
    )
    links = materialize(
        identifications.select(
            COOKIE_ID_COLUMN, normalize_email("email").alias("email")
        ).distinct(),
        "links",
    )
    clustered = skew_join(
        links, find_linked_groups(links, COOKIE_ID_COLUMN, "email"), COOKIE_ID_COLUMN
    ).selectExpr(
        f"stack(2, 'cookie', {COOKIE_ID_COLUMN}, 'email', email) AS (node_type, node_value)",
        f"coalesce(group_id, {COOKIE_ID_COLUMN}) AS cluster_id",
    )
    nodes = clustered.distinct()
    cluster_sizes = nodes.groupBy("cluster_id").agg(
        F.expr("count_if(node_type = 'cookie') AS cookie_count"),
        F.expr("count_if(node_type = 'email') AS email_count"),
    )
    return skew_join(nodes, cluster_sizes, "cluster_id", "inner")
