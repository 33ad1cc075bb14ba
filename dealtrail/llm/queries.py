"""Predefined queries over a directory with the documents, labels, benchmark and pages tables.

Large outputs such as texts and token ids are reported as SHA-256 digests, so that two runs can be
compared cheaply. The underlying operators return the full values.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealtrail.errors import BadArgument
from dealtrail.llm import bpe
from dealtrail.llm.decontamination import (
    build_index,
    summarize_contamination,
    find_matches,
)
from dealtrail.llm.licenses import scan_licenses
from dealtrail.llm.line_dedup import dedupe_lines
from dealtrail.llm.lm_scoring import cross_entropy_difference
from dealtrail.llm.near_dedup import near_duplicate_groups
from dealtrail.llm.support.training import Classifier
from dealtrail.llm.token_counts import WordPieceTokenizer, count_tokens
from dealtrail.llm.toxicity import score_toxicity, train_toxicity
from dealtrail.llm.url_filter import ALLOW, BLOCK, filter_urls

BYTE_PAIR_FILE = "byte_bpe_50k.json"
WORD_PIECE_FILE = "piece_bpe_32k.model"
# Crawl policy: each rule matches a host (including its subdomains) and a path prefix.
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir``, falling back to $TOKENIZER_DIR."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise BadArgument(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document against those labelled high quality; lower means more similar."""
    high_quality_labels = read_table(spark, data_dir, "labels").filter("quality = 1")
    return cross_entropy_difference(_read_texts(spark, data_dir), high_quality_labels)


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count words and WordPiece tokens per document, for token budgets and length filters."""
    tokenizer = WordPieceTokenizer.from_sentencepiece(
        resolve_tokenizer_path(WORD_PIECE_FILE, tokenizer_dir)
    )
    return count_tokens(_read_texts(spark, data_dir), tokenizer).drop("text")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best licence match, its offsets, and all detected licences."""
    return scan_licenses(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "license",
        "similarity",
        "get(matches, 0).start AS match_start",
        "get(matches, 0).end AS match_end",
        "bigint(size(matches)) AS n_matches",
        "array_join(sort_array(array_distinct(matches.license)), ',') AS licenses",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and boilerplate line counts and a digest of its cleaned text."""
    text_digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return dedupe_lines(_read_texts(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", text_digest
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, generalising from them if none matches."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, URL_RULES).drop("url")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, and with which items."""
    index = build_index(_read_texts(spark, data_dir))
    matches = find_matches(index, read_table(spark, data_dir, "benchmark"))
    return summarize_contamination(index, matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    tokenizer = bpe.BytePairTokenizer.from_file(
        resolve_tokenizer_path(BYTE_PAIR_FILE, tokenizer_dir)
    )
    return bpe.round_trip(_read_texts(spark, data_dir), tokenizer, packed=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    return near_duplicate_groups(_read_texts(spark, data_dir)).drop("text_hash")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out of training."""
    scored = score_toxicity(
        _read_texts(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", "log_ratio"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> Classifier:
    """Train a toxicity classifier on the labelled documents, holding out 25% for evaluation."""
    labels = read_table(spark, data_dir, "labels")
    return train_toxicity(_read_texts(spark, data_dir), labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
