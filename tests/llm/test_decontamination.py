"""Test positional index matching against a brute-force sliding-window scan."""

import re
from random import Random

import pytest

from dealtrail.functions.frames import create_literal_df
from dealtrail.llm.decontamination import (
    build_index,
    summarize_contamination,
    decontaminate,
    find_matches,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_numbered_documents,
    create_documents,
)


def benchmark(spark, rows):
    return create_literal_df(spark, rows, "item_id long, text string")


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(text, items, window, slop):
    words = words_of(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in enumerate(map(words_of, items)):
        for offset in range(max(len(item_words) - window + 1, bool(item_words))):
            for start in range(len(words)):
                remaining = item_words[offset : offset + window]
                if words[start] != remaining[0]:
                    continue
                for end, word in enumerate(
                    words[start : start + len(remaining) + slop], start + 1
                ):
                    remaining = remaining[word == remaining[0] :]
                    if not remaining:
                        hit_positions.update(range(start, end))
                        matched_ids.add(str(item_id))
                        break
    return len(words), len(hit_positions), sorted(matched_ids), bool(hit_positions)


@pytest.mark.parametrize(
    ("window", "slop", "per_block"), [(5, 0, 1000), (5, 2, 20), (1, 0, 1000)]
)
def test_contamination_report_matches_brute_force(spark, window, slop, per_block):
    rng = Random(window + slop)

    def make_text(max_words):
        return " ".join(
            rng.choices(["a", "A,", "b", "é", "c_d"], k=rng.randint(3, max_words))
        )

    texts = [*(make_text(40) for _ in range(80)), *EDGE_CASE_TEXTS]
    items = [
        *(make_text(9) for _ in range(12)),
        None,
        "?!",
        "x",
        "a a a a a a a",
        "never seen",
    ]
    index_df = build_index(create_numbered_documents(spark, texts))
    matches_df = find_matches(
        index_df, benchmark(spark, enumerate(items)), window, slop, per_block
    )
    report = collect_ordered_by_id(
        summarize_contamination(index_df, matches_df),
        "n_words",
        "n_hit",
        "item_ids",
        "contaminated",
    )
    assert report == [brute_force(text, items, window, slop) for text in texts]


def test_match_spans_are_merged_within_document_boundaries(spark, tmp_path):
    texts = ["so one two three four, one two", "three; two three four", "one two three"]
    build_index(
        create_numbered_documents(spark, texts).orderBy("doc_id").coalesce(1),
        str(tmp_path / "index"),
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    matches_df = find_matches(
        index_df, benchmark(spark, [(7, "One two three four")]), window=3
    )
    assert collect_ordered_by_id(matches_df, "item_id", "start", "end") == [
        ("7", 1, 5),
        ("7", 1, 4),
        ("7", 0, 3),
    ]


def test_rows_with_duplicate_or_null_ids_are_checked_independently(spark):
    rows = [
        (None, "leak"),
        (None, "fine"),
        (1, "a leak"),
        (1, "a leak"),
        (1, "clean"),
        (2, None),
    ]
    documents = create_documents(spark, rows)
    benchmark_df = benchmark(spark, [(None, "leak"), (None, "leak")])
    assert collect_ordered_by_id(decontaminate(documents, benchmark_df), "text") == [
        "fine",
        "clean",
        None,
    ]
    assert decontaminate(documents, benchmark_df.limit(0)).count() == len(rows)
    index_df = build_index(documents)
    report_df = summarize_contamination(
        index_df, find_matches(index_df, benchmark_df)
    ).filter("contaminated")
    assert collect_ordered_by_id(report_df, "doc_id", "n_hit", "item_ids") == [
        (None, 1, []),
        (1, 1, []),
        (1, 1, []),
    ]


def test_corpus_without_words_has_no_matches(spark):
    index_df = build_index(create_numbered_documents(spark, [None, "", "?"]))
    assert find_matches(index_df, benchmark(spark, [(1, "word")])).count() == 0
