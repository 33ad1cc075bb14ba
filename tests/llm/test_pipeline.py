"""Test the pipeline on injected bad data and the built-in reports against their reference SQL."""

from importlib.resources import files
from random import Random

import duckdb
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from dealtrail.functions.frames import create_literal_df
from dealtrail.llm import queries
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    collect_ordered_by_id,
    create_numbered_documents,
    generate_text,
    create_documents,
)


@pytest.mark.parametrize(
    "name", ["repeated_lines", "benchmark_overlap", "near_duplicates"]
)
def test_reports_match_reference_sql(spark, medium_tables, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{medium_tables}/{table}.parquet").create_view(table)
    expected = connection.sql(
        (files("dealtrail.llm") / "sql" / f"{name}.sql").read_text()
    )
    assert_same_rows(
        getattr(queries, name)(spark, medium_tables), expected.to_arrow_table()
    )


def test_each_stage_removes_injected_bad_data(spark, tmp_path):
    rng = Random(8)
    texts = [generate_text(rng, 120) for _ in range(100)]
    boilerplate = generate_text(rng, 60)
    question = generate_text(rng, 30)
    expected = dict(enumerate(texts))
    for doc_id in range(20):
        # "zqwyx" is a synthetic toxic term.
        texts[doc_id] = f"{expected.pop(doc_id)} zqwyx zqwyx zqwyx"
    for doc_id in (30, 31, 32):
        texts[doc_id] += f"\n{boilerplate}"
    expected[32] = texts[32]
    texts[41], texts[42] = texts[40], f"{texts[40]} again"
    texts[50] += f" {question.title()}"
    del expected[41], expected[42], expected[50]
    tables = {
        "documents": (
            [(doc_id, text, len(text)) for doc_id, text in enumerate(texts)],
            "doc_id long, text string, n_chars long",
        ),
        "labels": ([(i, int(i < 20)) for i in range(5, 90)], "doc_id long, toxic int"),
        "benchmark": ([(1, question)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        create_literal_df(spark, rows, schema).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    tokenizer = Tokenizer.from_file(
        str(queries.resolve_tokenizer_path(queries.BYTE_PAIR_FILE))
    )
    encoded = collect_ordered_by_id(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "token_ids"
    )
    assert {
        doc_id: tokenizer.decode(token_ids) for doc_id, token_ids in encoded
    } == expected
    documents = queries.read_table(spark, str(tmp_path), "documents")
    deduped_df = corpus_pipeline.remove_repeated_lines(spark, documents, str(tmp_path))
    assert deduped_df.filter("n_chars <> length(text)").isEmpty()


def test_removes_toxic_rows_from_unlabeled_batch(spark, tmp_path):
    rng = Random(4)

    def make_text(is_toxic):
        # "zqwyx" is a synthetic toxic term.
        return generate_text(rng, 120) + " zqwyx" * 3 * is_toxic

    toxic_labels = [int(doc_id < 20) for doc_id in range(100)]
    create_numbered_documents(spark, map(make_text, toxic_labels)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df = create_literal_df(
        spark, enumerate(toxic_labels), "doc_id long, toxic int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    batch_df = create_documents(
        spark, [(1000, make_text(1)), (1001, make_text(0)), (1002, None)]
    )
    filtered_df = corpus_pipeline.remove_toxic(spark, batch_df, str(tmp_path))
    assert collect_ordered_by_id(filtered_df, "doc_id") == [1001, 1002]
