"""Fingerprint text with Merkle trees, using only built-in Spark functions.

The root hashes its sections, each section hashes its paragraphs, and each paragraph hashes its
sentences. Equal root hashes imply equal texts; otherwise the differing branches locate the edits.
Paragraphs end at line feeds. Sections use content-defined chunking: they end at blank lines and
after roughly one in eight paragraphs, selected by hash, so inserting a paragraph leaves all other
sections unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtrail.functions.joins import skew_join

SENTENCE_END_PATTERN = r"(?<=[.!?] )"
HASH_HEX_LENGTH = 64
# Two of the 16 possible leading hex digits sort below this value, which selects 1 in 8 hashes.
SECTION_BOUNDARY_THRESHOLD = "2"


def fingerprint(documents: DataFrame) -> DataFrame:
    """Add the Merkle ``tree`` and its root hash, ``fingerprint``, to every row.

    Duplicate rows and rows with null ids are included. Null text is treated as empty, and text is
    never truncated. Existing output columns are overwritten. Empty input produces empty output.
    """
    with_trees = documents.withColumn("tree", merkle_tree(F.col("text")))
    return with_trees.withColumn("fingerprint", F.col("tree.hash"))


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a text, treating null as an empty string.

    The root has a SHA-256 ``hash`` and ``sections``. Each section has a ``hash`` and
    ``paragraphs``. Each paragraph has a ``hash``, its zero-based ``number`` in the text and
    ``sentences``.
    """
    paragraphs = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"), _build_paragraph_node
    )
    return _evaluate_once(
        _evaluate_once(paragraphs, _build_sections),
        lambda nodes: _build_node("sections", nodes, nodes["hash"]),
    )


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the Dice coefficient (0 to 1) of two trees' sentences, weighted by character count.

    Identical texts score 1. Each distinct sentence counts once, regardless of position.
    """

    def compute_dice(left: Column, right: Column) -> Column:
        shared_chars = _count_characters(F.array_intersect(left, right))
        return (
            2
            * shared_chars
            / F.greatest(_count_characters(left) + _count_characters(right), F.lit(1))
        )

    similarity = F.zip_with(
        F.array(_distinct_leaves(tree)), F.array(_distinct_leaves(other)), compute_dice
    )[0]
    return F.when(tree["hash"] == other["hash"], 1.0).otherwise(similarity)


def first_changed_paragraph(tree: Column, other: Column) -> Column:
    """Return the index of the first paragraph where two trees differ, or null if they are equal."""

    def map_first_mismatch(
        left: Column, right: Column, func: Callable[[Column, Column], Column]
    ) -> Column:
        hashes_match = F.zip_with(
            left["hash"], right["hash"], lambda x, y: x.eqNullSafe(y)
        )
        mismatch_index = F.coalesce(
            F.array_position(hashes_match, False) - 1, F.lit(0)
        ).cast("int")
        return _evaluate_once(
            mismatch_index, lambda index: func(F.get(left, index), F.get(right, index))
        )

    def find_in_section(left: Column, right: Column) -> Column:
        return map_first_mismatch(left["paragraphs"], right["paragraphs"], F.coalesce)[
            "number"
        ]

    return map_first_mismatch(tree["sections"], other["sections"], find_in_section)


def diff_paragraphs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the paragraphs that differ between two ``fingerprint`` outputs, without reading text.

    Each row has ``doc_id``, ``change`` (removed or added) and the ``section`` and ``paragraph``
    indices in the version containing the paragraph. Only roots and sections whose hashes differ
    are expanded. Moved paragraphs are not reported; all paragraphs of added or deleted documents
    are. Rows with the same id, including null, are compared as a group.
    """
    level_projections = (
        ("doc_id", "tree.*"),
        (
            "doc_id",
            "inline(transform(sections, (s, n) -> (n AS section, s.hash, s.paragraphs)))",
        ),
        ("doc_id", "section", "inline(paragraphs)"),
    )
    join_keys = ["doc_id", "hash"]
    for columns in level_projections:
        old_nodes = before.selectExpr(*columns)
        new_nodes = after.selectExpr(*columns)
        before = skew_join(
            old_nodes,
            new_nodes.select(join_keys).distinct(),
            join_keys,
            "left_anti",
            nulls_match=True,
        )
        after = skew_join(
            new_nodes,
            old_nodes.select(join_keys).distinct(),
            join_keys,
            "left_anti",
            nulls_match=True,
        )
    position_columns = ("section", "number AS paragraph")
    removed = before.selectExpr("doc_id", "'removed' AS change", *position_columns)
    return removed.union(
        after.selectExpr("doc_id", "'added' AS change", *position_columns)
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without Spark re-evaluating ``value`` at every reference."""
    return F.transform(F.array(value), func)[0]


def _build_node(
    child_field: str, children: Column, hashes: Column, *extra_fields: Column
) -> Column:
    digest = F.sha2(F.concat_ws(" ", F.lit(child_field), hashes), 256)
    return F.struct(digest.alias("hash"), *extra_fields, children.alias(child_field))


def _build_paragraph_node(text: Column, number: Column) -> Column:
    """Build a paragraph node. Each leaf is a sentence's hash followed by its character count."""
    leaves = F.transform(
        F.split(text, SENTENCE_END_PATTERN),
        lambda sentence: F.concat(
            F.sha2(sentence, 256), F.length(sentence).cast("string")
        ),
    )
    return _evaluate_once(
        leaves,
        lambda nodes: _build_node("sentences", nodes, nodes, number.alias("number")),
    )


def _build_sections(paragraphs: Column) -> Column:
    def is_section_end(paragraph: Column) -> Column:
        is_blank = paragraph["sentences"][0] == F.concat(
            F.sha2(F.lit(""), 256), F.lit("0")
        )
        is_last = paragraph["number"] == F.size(paragraphs) - 1
        return is_blank | is_last | (paragraph["hash"] < SECTION_BOUNDARY_THRESHOLD)

    def split_into_sections(ends: Column) -> Column:
        def build_section(end: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(ends, index - 1), F.lit(-1))
            children = F.slice(paragraphs, previous_end + 2, end - previous_end)
            return _evaluate_once(
                children, lambda nodes: _build_node("paragraphs", nodes, nodes["hash"])
            )

        return F.transform(ends, build_section)

    return _evaluate_once(
        F.filter(paragraphs, is_section_end)["number"], split_into_sections
    )


def _distinct_leaves(tree: Column) -> Column:
    return F.array_distinct(
        F.flatten(F.flatten(tree["sections"]["paragraphs"])["sentences"])
    )


def _count_characters(leaves: Column) -> Column:
    def add_leaf_length(total: Column, leaf: Column) -> Column:
        return total + F.substr(leaf, F.lit(HASH_HEX_LENGTH + 1)).cast("long")

    return F.aggregate(leaves, F.lit(0).cast("long"), add_leaf_length)
