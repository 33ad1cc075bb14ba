"""Test all operators and stages on nulls, duplicates, long texts, column conflicts and empty input."""

import pytest

import corpus_pipeline
from dealtrail.functions.frames import create_literal_df
from dealtrail.llm import bpe
from dealtrail.llm.decontamination import (
    build_index,
    summarize_contamination,
    find_matches,
)
from dealtrail.llm.fingerprints import fingerprint
from dealtrail.llm.licenses import scan_licenses
from dealtrail.llm.line_dedup import dedupe_lines
from dealtrail.llm.lm_scoring import cross_entropy_difference
from dealtrail.llm.near_dedup import near_duplicate_groups
from dealtrail.llm.token_counts import WordPieceTokenizer, count_tokens
from dealtrail.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, add_dummy_columns

BYTE_LEVEL_TOKENIZER = bpe.BytePairTokenizer([bytes([byte]) for byte in range(256)], [])
CONFLICTING_COLUMN_NAMES = """row text_hash hash tree fingerprint n_words n_tokens n_lines n_dropped lines keep_runs
    position label node count block mark score predicted toxic license matches item_id token_ids
    decoded signature kept turn a.b""".split()


def overlap(documents):
    index_df = build_index(documents)
    benchmark_df = documents.selectExpr("doc_id AS item_id", "text")
    return summarize_contamination(index_df, find_matches(index_df, benchmark_df))


def toxicity(documents):
    labels_df = documents.selectExpr("doc_id", "int(pmod(doc_id, 2)) AS toxic")
    return score_toxicity(documents, train_toxicity(documents, labels_df))


OPERATORS = {
    "score": lambda documents: cross_entropy_difference(
        documents, documents.filter("doc_id > 5")
    ),
    "fingerprint": fingerprint,
    "n_tokens": lambda documents: count_tokens(
        documents, WordPieceTokenizer("abx", "abx")
    ),
    "matches": scan_licenses,
    "n_dropped": dedupe_lines,
    "n_hit": overlap,
    "decoded": lambda documents: bpe.decode(
        bpe.encode(documents, BYTE_LEVEL_TOKENIZER), BYTE_LEVEL_TOKENIZER
    ),
    "component_id": near_duplicate_groups,
    "predicted": toxicity,
}


@pytest.fixture(scope="module")
def documents(spark):
    long_text = " ".join(f"w{i % 5000}" for i in range(200_000)) + " " + "x" * 300_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "no id"),
        (-(2**63), long_text),
    ]
    rows += [(2**63 - 1, "twice"), (2**63 - 1, "twice"), (2**63 - 1, "same id")]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return create_literal_df(
        spark, ((*row, None, None, None) for row in rows), schema
    ).repartition(2)


@pytest.mark.parametrize("column", OPERATORS)
def test_operators_preserve_row_count_and_ignore_extra_columns(documents, column):
    baseline, with_conflicts, empty = (
        sorted(map(repr, OPERATORS[column](df).select("doc_id", column).collect()))
        for df in (
            documents,
            add_dummy_columns(documents, *CONFLICTING_COLUMN_NAMES),
            documents.limit(0),
        )
    )
    assert (len(baseline), with_conflicts == baseline, empty) == (
        documents.count(),
        True,
        [],
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_preserve_clean_rows_and_input_columns(
    spark, documents, small_tables, name, stage
):
    input_df = add_dummy_columns(documents, *CONFLICTING_COLUMN_NAMES)
    result_df = stage(spark, input_df, small_tables)
    result_rows, input_rows = (
        sorted(map(repr, df.collect())) for df in (result_df, input_df)
    )
    if name == "bpe":
        assert (
            result_df.filter("lossless").count() == len(result_rows) == len(input_rows)
        )
    else:
        assert (
            result_rows
            == (sorted(set(input_rows)) if name == "near_dedup" else input_rows)
        ) is True
    empty_df = stage(spark, input_df.limit(0), small_tables)
    assert (empty_df.count(), empty_df.dtypes) == (0, result_df.dtypes)
