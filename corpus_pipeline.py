"""Corpus pipeline: filter toxic text, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the previous stage's output and the directory containing the other tables. All but
the last preserve their input columns, regardless of name. Null text is treated as empty, long texts
are not truncated, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealtrail.llm import bpe
from dealtrail.llm.decontamination import decontaminate
from dealtrail.llm.line_dedup import dedupe_lines
from dealtrail.llm.near_dedup import drop_near_duplicates
from dealtrail.llm.queries import (
    BYTE_PAIR_FILE,
    read_table,
    resolve_tokenizer_path,
    toxicity_model,
)
from dealtrail.llm.toxicity import drop_toxic
from dealtrail.session import start_session
from dealtrail.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Classification uses only the text, so ``docs`` may be a new, unlabelled batch.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines that appear in three or more documents, and update ``n_chars``.

    Each such line is kept only in the document with the highest id. No rows are dropped, even if
    their text becomes empty. Rows with a null id keep all their lines.
    """
    metadata = F.struct("*").dropFields("text").alias("row")
    deduped_df = dedupe_lines(docs.select("doc_id", "text", metadata))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", length)
    return deduped_df.select(*(row[name].alias(name) for name in docs.columns))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, and deduplicate repeated rows.

    Rows with no words or a null id are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or contain a shorter item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids`` and flag whether the round trip is lossless."""
    tokenizer = bpe.BytePairTokenizer.from_file(resolve_tokenizer_path(BYTE_PAIR_FILE))
    decoded_df = bpe.round_trip(docs.select("doc_id", "text"), tokenizer)
    is_lossless = (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless")
    return decoded_df.select("doc_id", "n_tokens", "token_ids", is_lossless)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "source", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(start_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
