"""Test toxicity scoring against reference Kneser-Ney models and held-out labels.

The toxic terms in these tests are synthetic.
"""

from collections import Counter
from math import log, prod
from random import Random

import pytest

from dealtrail.functions.frames import create_literal_df
from dealtrail.llm.queries import read_table, toxicity_scores
from dealtrail.llm.support import training
from dealtrail.llm.support.training import SampleLimit
from dealtrail.llm.toxicity import (
    NEUTRAL_WORDS,
    KneserNey,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_numbered_documents,
    generate_text,
)


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, toxic int")


def test_log_ratio_matches_reference_kneser_ney_models(spark):
    def extract_trigrams(word):
        return [f"^^{word}$"[pos : pos + 3] for pos in range(len(word) + 1)]

    texts = ["abba cab cab bad", "grr grrab abgr grr", "grab a zzz", ""]
    class_counts = [
        Counter(ngram for word in text.split() for ngram in extract_trigrams(word))
        for text in texts[:2]
    ]
    shared_counts = Counter(
        bigram[1]
        for bigram in {ngram[1:] for counts in class_counts for ngram in counts}
    )

    def estimate_prob(ngram, trigram_counts):
        probability = 1 / 256
        for order, counts in enumerate(
            (shared_counts, Counter(key[1:] for key in trigram_counts), trigram_counts),
            1,
        ):
            if successor_counts := [
                n for key, n in counts.items() if key[:-1] == ngram[-order:-1]
            ]:
                discounted_count = max(counts[ngram[-order:]] - 0.75, 0)
                probability = (
                    discounted_count + 0.75 * len(successor_counts) * probability
                ) / sum(successor_counts)
        return probability

    def compute_log_ratio(words):
        ratios = (
            prod(
                estimate_prob(ngram, class_counts[1])
                / estimate_prob(ngram, class_counts[0])
                for ngram in extract_trigrams(word)
            )
            for word in words
        )
        return sum(log(0.9 + 0.1 * ratio) for ratio in ratios) / (
            len(words) + NEUTRAL_WORDS
        )

    documents = create_numbered_documents(spark, texts)
    method = KneserNey(order=3, shared_order=1, discount=0.75, toxic_share=0.1)
    model = train_toxicity(documents, labels(spark, [(0, 0), (1, 1)]), method)
    scores_df = score_toxicity(documents, model)
    expected = [compute_log_ratio(text.split()) for text in texts]
    assert collect_ordered_by_id(scores_df, "log_ratio") == pytest.approx(
        expected, abs=1e-6
    )


def test_detects_unseen_word_forms_with_bounded_training_sample(spark, monkeypatch):
    rng = Random(7)
    sampled_rows = []
    original_draw = training._draw

    def make_text(is_toxic, suffix):
        toxic_terms = [
            f"{rng.choice(('zqwyx', 'xjorq'))}{suffix}" for _ in range(3 * is_toxic)
        ]
        return " ".join([generate_text(rng, 100), *toxic_terms])

    def spy_draw(*args):
        sampled_rows.extend(original_draw(*args).collect())
        return original_draw(*args)

    monkeypatch.setattr(training, "_draw", spy_draw)
    toxic_labels = [int(doc_id % 5 == 0) for doc_id in range(600)]
    texts = [
        make_text(label, "" if doc_id < 400 else "ish")
        for doc_id, label in enumerate(toxic_labels)
    ]
    documents = create_numbered_documents(spark, [*texts, *EDGE_CASE_TEXTS])
    labels_df = labels(spark, enumerate(toxic_labels[:400]))
    model = train_toxicity(
        documents, labels_df, bound=SampleLimit(texts=70, text_bytes=30_000)
    )
    assert collect_ordered_by_id(
        score_toxicity(documents, model), "predicted"
    ) == toxic_labels + [0] * len(EDGE_CASE_TEXTS)
    assert 55_000 < sum(len(row.text.encode()) for row in sampled_rows) <= 60_000


def test_detects_mild_toxicity_despite_severe_training_examples(spark):
    rng = Random(3)
    toxic_term_counts = [0] * 160 + [60] * 32 + [2] * 8
    texts = [
        generate_text(rng, 100) + " zqwyx" * count
        for count in [*toxic_term_counts, 2, 0]
    ]
    documents = create_numbered_documents(spark, texts)
    model = train_toxicity(
        documents, labels(spark, enumerate(min(n, 1) for n in toxic_term_counts))
    )
    assert collect_ordered_by_id(score_toxicity(documents, model), "predicted")[
        -2:
    ] == [1, 0]


@pytest.mark.parametrize(
    ("rows", "score"),
    [
        ([], 0),
        ([(0, 1), (0, 1), (1, None), (None, 0), (9, 0)], 0),
        ([(0, 0), (0, 1)], 0.5),
    ],
)
def test_handles_missing_and_conflicting_labels(spark, rows, score):
    documents = create_numbered_documents(spark, ["some text", None])
    scores_df = score_toxicity(
        documents, train_toxicity(documents, labels(spark, rows))
    )
    assert collect_ordered_by_id(scores_df, "score") == pytest.approx([score, score])


def test_held_out_f1_score_exceeds_threshold(spark, medium_tables):
    scores_df = toxicity_scores(spark, medium_tables).filter("held_out")
    labeled_df = scores_df.join(read_table(spark, medium_tables, "labels"), "doc_id")
    confusion = Counter(collect_ordered_by_id(labeled_df, "toxic", "predicted"))
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.75
    )
