"""Queries for identity resolution and person deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealtrail.operators import identity, matching, persons
from dealtrail.plans.models import Models


def latest_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently converted lead for each contact."""
    return persons.get_latest_conversions(Models.from_parquet(spark, data_dir).leads)


def merge_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine CRM contacts and unconverted leads into one DataFrame of persons."""
    return Models.from_parquet(spark, data_dir).merged_persons


def resolve_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each web cookie to persons using the first email seen for that cookie."""
    return Models.from_parquet(spark, data_dir).identity


def identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return later emails that conflict with the first email seen for each cookie."""
    return identity.find_identity_conflicts(Models.from_parquet(spark, data_dir).events)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the cookie-email graph, with each component's size."""
    return identity.build_identity_clusters(Models.from_parquet(spark, data_dir).events)


def dedupe_persons_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surviving person for each shared email, with the earliest record's lead source."""
    return persons.dedupe_by_email(Models.from_parquet(spark, data_dir).merged_persons)


def fuzzy_person_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group leads and contacts with the same company and similar names but different emails."""
    models = Models.from_parquet(spark, data_dir)
    return matching.match_similar_persons(
        models.merged_persons, models.leads, models.accounts
    )
