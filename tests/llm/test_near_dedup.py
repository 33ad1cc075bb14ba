"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from dealtrail.llm import near_dedup
from dealtrail.llm.minhash import SIGNATURE_DTYPE, MinHash
from dealtrail.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_numbered_documents,
    generate_text,
    create_documents,
)


def brute_force(texts):
    shingle_sets = []
    for words in ((text or "").encode().lower().split() for text in texts):
        shingle_sets.append(
            {
                tuple(words[pos : pos + 5])
                for pos in range(max(len(words) - 4, bool(words)))
            }
        )
    groups = list(range(len(texts)))
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        enumerate(shingle_sets), 2
    ):
        if groups[left_id] == groups[right_id]:
            continue
        n_shared = len(left_shingles & right_shingles)
        if left_shingles and 100 * n_shared >= 75 * (
            len(left_shingles) + len(right_shingles) - n_shared
        ):
            min_group, max_group = sorted((groups[left_id], groups[right_id]))
            groups = [min_group if group == max_group else group for group in groups]
    return [
        (len(shingle_sets[doc_id]), group, group == doc_id)
        for doc_id, group in enumerate(groups)
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.mark.parametrize("stripe_shingles", [4_000, 400_000])
def test_groups_match_brute_force(spark, stripe_shingles):
    rng = Random(stripe_shingles)
    base_text = generate_text(rng, 120)
    passage = generate_text(rng, 70)
    edit_chain = [generate_text(rng, 150)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], rng.randint(2, 5)))
    texts = [
        *(apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(150)),
        *(f"{passage} {generate_text(rng, rng.randint(6, 40))}" for _ in range(150)),
        *edit_chain,
        *(generate_text(rng, rng.randint(1, 30)) for _ in range(60)),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(
        create_numbered_documents(spark, texts), stripe_shingles=stripe_shingles
    )
    assert collect_ordered_by_id(
        groups_df, "n_shingles", "component_id", "kept"
    ) == brute_force(texts)


def test_jaccard_threshold_is_inclusive(spark):
    texts = ["a b c d e f g", "A\tb c  d e f g h", "p q r s t u", "p q r s t u v"]
    groups_df = near_duplicate_groups(
        create_numbered_documents(spark, [*texts, "x y", "X Y", "x y z"])
    )
    assert collect_ordered_by_id(groups_df, "component_id") == [0, 0, 2, 3, 4, 4, 6]


@pytest.fixture
def tiled(monkeypatch):
    """Record the number of texts that each comparison step sends to its tasks."""
    counts = []
    original_map_groups = near_dedup.map_groups

    def spy_map_groups(df, *args):
        counts.append(df.count())
        return original_map_groups(df, *args)

    monkeypatch.setattr(near_dedup, "map_groups", spy_map_groups)
    return counts


def test_avoids_all_pairs_comparison_for_large_groups_and_shared_passage(spark, tiled):
    rng = Random(6)
    base_text = generate_text(rng, 200)
    passage = generate_text(rng, 60)
    texts = [generate_text(Random(0), 50)] * 1000 + [
        apply_random_edits(rng, base_text, 2) for _ in range(1000)
    ]
    texts += [f"{passage} {generate_text(rng, 30)}" for _ in range(1000)]
    groups_df = near_duplicate_groups(
        create_numbered_documents(spark, texts), stripe_shingles=10_000
    )
    assert collect_ordered_by_id(groups_df, "component_id") == [0] * 1000 + [
        1000
    ] * 1000 + list(range(2000, 3000))
    assert sum(tiled) < len(texts)


def test_avoids_all_pairs_comparison_when_few_members_match_representative(
    spark, tiled
):
    rng = Random(9)
    base_text = generate_text(rng, 200)
    texts = [apply_random_edits(rng, base_text, rng.randint(3, 4)) for _ in range(1200)]
    groups_df = near_duplicate_groups(
        create_numbered_documents(spark, texts), stripe_shingles=20_000
    )
    assert collect_ordered_by_id(
        groups_df, "n_shingles", "component_id", "kept"
    ) == brute_force(texts)
    assert sum(tiled) < 4 * len(texts)


def test_minhash_signatures_estimate_jaccard_similarity():
    word_lists = [[f"{pair_id}-{i}" for i in range(74)] for pair_id in range(300)]
    texts = [
        " ".join(part) for words in word_lists for part in (words[:64], words[10:])
    ]
    signatures = np.frombuffer(
        b"".join(MinHash().sketch(pa.array(texts))[2]), SIGNATURE_DTYPE
    )
    estimates = np.equal(*signatures.reshape(300, 2, -1).swapaxes(0, 1)).mean(axis=1)
    assert (
        estimates.mean() == pytest.approx(50 / 70, abs=0.01) and estimates.std() < 0.045
    )


def test_handles_duplicate_and_null_ids(spark):
    rows = [(None, "a"), (1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "")]
    documents = create_documents(spark, [*rows, (5, "")])
    assert collect_ordered_by_id(near_duplicate_groups(documents), "component_id") == [
        None,
        1,
        1,
        1,
        1,
        1,
        4,
        5,
    ]
    assert collect_ordered_by_id(drop_near_duplicates(documents), "doc_id") == [
        None,
        1,
        4,
        5,
    ]
