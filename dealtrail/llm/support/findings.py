"""Helpers for materializing the results of a corpus scan and joining them back to documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealtrail.functions.joins import skew_join
from dealtrail.sources.scratch import new_scratch_path, scratch_scope

# Include the text hash so that a finding never joins to a different text with the same or null id.
DOCUMENT_KEY = ("doc_id", "text_hash")

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_document_keys(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns, followed by ``extra_cols``."""
    text_hash = F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return documents.select(
        F.col("doc_id").cast("long"), text_hash.alias("text_hash"), *extra_cols
    )


def join_findings(
    documents: DataFrame, findings: DataFrame, how: str = "left"
) -> DataFrame:
    """Join on ``DOCUMENT_KEY``, nesting the original document columns in the ``row`` struct."""
    keyed_documents = select_document_keys(documents, F.struct("*").alias("row"))
    return skew_join(keyed_documents, findings, DOCUMENT_KEY, how, nulls_match=True)


def stored(
    spark: SparkSession, label: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Run a multi-step job eagerly and persist only its result in the shared scratch directory.

    Each step's shuffle files are deleted once its table is written, and intermediate tables are
    deleted at the end, so peak disk usage depends on the largest step rather than on all steps.
    """
    path = new_scratch_path(spark, label)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, True)
    try:
        with scratch_scope(spark):
            result_df = build_df()
            result_df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(result_df.schema).parquet(path)
