"""Test line deduplication against a brute-force reference implementation."""

from collections import defaultdict
from random import Random

import pytest

from dealtrail.llm.line_dedup import dedupe_lines, keep_bitmaps
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_numbered_documents,
    create_documents,
)

FOOTER = "subscribe to our news"


def brute_force(texts, min_documents):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for line in text.split("\n"):
            if len(normalize(line)) >= 20:
                doc_ids_by_line[normalize(line)].add(doc_id)
    retained_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents
    }
    return [
        "\n".join(
            line
            for line in text.split("\n")
            if retained_id_by_line.get(normalize(line), doc_id) == doc_id
        )
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("min_documents", [2, 3, 9])
def test_dedup_matches_brute_force_across_batch_boundaries(
    spark, tiny_batches, min_documents
):
    rng = Random(min_documents)
    lines = [
        FOOTER,
        f"\x0b {FOOTER.upper()}\r",
        f"{FOOTER}\xa0",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
    ]
    lines = lines * 4 + [f"a line of its own, number {i}" for i in range(80)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 9)) * 2) for _ in range(70)]
    deduped_df = dedupe_lines(
        create_numbered_documents(spark, texts), min_documents=min_documents
    )
    assert collect_ordered_by_id(deduped_df, "text") == brute_force(
        texts, min_documents
    )


def test_bitmaps_are_run_length_encoded_and_omit_unchanged_documents(spark):
    texts = [
        f"a\nb\n{FOOTER}\n{FOOTER}\nc\n{FOOTER}",
        FOOTER,
        f"{FOOTER}\n{FOOTER}",
        "d",
    ]
    runs = collect_ordered_by_id(
        keep_bitmaps(create_numbered_documents(spark, texts)), "doc_id", "keep_runs"
    )
    assert runs == [(0, [(0, 2), (4, 1)]), (1, [])]


def test_handles_duplicate_and_null_ids(spark):
    rows_with_two_ids = [
        (None, FOOTER),
        (1, FOOTER),
        (1, FOOTER),
        (1, f"own\n{FOOTER}"),
        (2, FOOTER),
    ]
    assert set(
        collect_ordered_by_id(
            dedupe_lines(create_documents(spark, rows_with_two_ids)), "n_dropped"
        )
    ) == {0}
    deduped_df = dedupe_lines(
        create_documents(spark, [*rows_with_two_ids, (3, FOOTER)])
    )
    assert collect_ordered_by_id(deduped_df, "text") == [
        FOOTER,
        "",
        "",
        "own",
        "",
        FOOTER,
    ]


def test_edge_case_texts_are_unchanged(spark):
    assert collect_ordered_by_id(
        dedupe_lines(create_numbered_documents(spark, EDGE_CASE_TEXTS)),
        "text",
        "n_lines",
        "n_dropped",
    ) == [(text, (text or "").count("\n") + 1, 0) for text in EDGE_CASE_TEXTS]
