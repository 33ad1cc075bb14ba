"""Test Merkle tree fingerprints against hashlib, along with similarity scores and paragraph diffs."""

import re
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from dealtrail.functions.frames import create_literal_df
from dealtrail.llm.fingerprints import (
    fingerprint,
    first_changed_paragraph,
    tree_similarity,
    diff_paragraphs,
    merkle_tree,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_numbered_documents,
    generate_text,
    create_documents,
)

PARAGRAPHS = [
    f"{generate_text(Random(seed), 6)}. {generate_text(Random(-seed), 4)}!"
    for seed in range(60)
]


def root(text):
    def digest(*parts):
        return sha256(" ".join(parts).encode()).hexdigest()

    sections = [[]]
    for paragraph in (text or "").split("\n"):
        leaves = (
            f"{digest(sentence)}{len(sentence)}"
            for sentence in re.split(r"(?<=[.!?] )", paragraph)
        )
        sections[-1].append(digest("sentences", *leaves))
        if not paragraph or sections[-1][-1][0] in "01":
            sections.append([])
    return digest(
        "sections", *(digest("paragraphs", *section) for section in sections if section)
    )


def test_root_hashes_match_reference_and_are_unique_per_text(spark):
    similar_texts = ("a. b", "a.\nb", "a. ", "a.", "a.\n", "b\na", "a\nb")
    texts = [*EDGE_CASE_TEXTS, *similar_texts, "\n".join(PARAGRAPHS)]
    root_hashes = collect_ordered_by_id(
        fingerprint(create_numbered_documents(spark, texts)), "fingerprint"
    )
    assert root_hashes == [root(text) for text in texts]
    assert len(set(root_hashes)) == len({text or "" for text in texts})


def test_tree_similarity_and_first_changed_paragraph(spark):
    full_text = "\n".join(PARAGRAPHS)
    cases = [
        (None, "", 1.0, None),
        (full_text, full_text, 1.0, None),
        ("aaa\nb", "aaa\ncc", 6 / 9, 1),
        ("one. two", "one. six", 10 / 16, 0),
        ("aa\nbb", "bb\naa", 1.0, 0),
        ("aa\n", "aa\n\nbb", 4 / 6, 2),
        ("aa", "", 0.0, 0),
        ("\n", "", 0.0, 1),
    ]
    pairs = ((doc_id, *case[:2]) for doc_id, case in enumerate(cases))
    pairs_df = create_literal_df(spark, pairs, "doc_id long, one string, other string")
    trees_df = pairs_df.withColumns(
        {column: merkle_tree(F.col(column)) for column in ("one", "other")}
    )
    result_df = trees_df.withColumns(
        {
            "near": tree_similarity(trees_df.one, trees_df.other),
            "first": first_changed_paragraph(trees_df.one, trees_df.other),
        }
    )
    assert collect_ordered_by_id(result_df, "near", "first") == [
        pytest.approx(case[2:]) for case in cases
    ]


def test_insertion_changes_one_section_and_diff_locates_edits(spark):
    inserted = [*PARAGRAPHS[:5], "New.", *PARAGRAPHS[5:]]
    changed = [*PARAGRAPHS[:40], "Other.", *PARAGRAPHS[41:]]
    before_df = fingerprint(
        create_numbered_documents(spark, ["\n".join(PARAGRAPHS)] * 3 + ["gone"])
    )
    after_df = fingerprint(
        create_numbered_documents(
            spark, map("\n".join, (inserted, changed, PARAGRAPHS[::-1]))
        )
    )
    old_hashes, new_hashes = (
        collect_ordered_by_id(df, "tree.sections.hash")[0]
        for df in (before_df, after_df)
    )
    assert len(old_hashes) > 3 and len(set(old_hashes) - set(new_hashes)) == 1
    assert collect_ordered_by_id(
        diff_paragraphs(before_df, after_df), "doc_id", "change", "paragraph"
    ) == [
        (0, "added", 5),
        (1, "added", 40),
        (1, "removed", 40),
        (3, "removed", 0),
    ]


def test_fingerprints_large_document_without_python_udfs(spark):
    text = "\n".join(map(str, range(100_000)))
    trees_df = fingerprint(create_documents(spark, [(None, text)]))
    assert collect_ordered_by_id(trees_df, "fingerprint") == [root(text)]
    assert not re.search(
        "Python|Arrow", trees_df._jdf.queryExecution().executedPlan().toString()
    )
