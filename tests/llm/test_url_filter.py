"""Tests for URL rule edge cases and Markov model scoring, using a reference and held-out URLs.

All URLs are synthetic.
"""

from collections import Counter, defaultdict
from math import log
from random import Random
from statistics import mean

import pytest

from dealtrail.errors import BadArgument
from dealtrail.functions.frames import create_literal_df
from dealtrail.llm.queries import URL_RULES
from dealtrail.llm.url_filter import (
    WittenBell,
    filter_urls,
    match_rules,
    train_url_model,
)
from tests.llm.corpus import collect_ordered_by_id, add_dummy_columns, generate_text


def pages(spark, urls):
    return create_literal_df(spark, enumerate(urls), "doc_id long, url string")


def test_parses_host_and_path_and_matches_longest_rule(spark):
    cases = {
        "https://A.Example.ORG/es/X?q=1": (
            "a.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org/en/15#top": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, None),
        "http://example.org:80/": ("example.org:80", "/", None, None),
        "http://É.com?to=http://a.org/": ("É.com", "", None, None),
        "://com/de/\n1": ("com", "/de/\n1", "com/de/", "block"),
        "example.org/es/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    matched_df = match_rules(pages(spark, cases), URL_RULES)
    assert collect_ordered_by_id(matched_df, "host", "path", "rule", "verdict") == list(
        cases.values()
    )
    with pytest.raises(BadArgument):
        match_rules(matched_df, {"org": "allow"})


def test_log_ratio_matches_reference_witten_bell_implementation(spark):
    def extract_ngrams(url):
        padded = f"^^{url}$"
        positions = range(2, len(padded))
        return [[(padded[i - n : i], padded[i]) for n in range(3)] for i in positions]

    def log_likelihood(url, examples):
        counts_by_context = defaultdict(Counter)
        for context, char in (
            ngram
            for example in examples
            for ngrams in extract_ngrams(example)
            for ngram in ngrams
        ):
            counts_by_context[context][char] += 1
        log_probs = []
        for ngrams in extract_ngrams(url):
            prob = 1 / 256
            for context, char in ngrams:
                if counts := counts_by_context[context]:
                    num_distinct = len(counts)
                    prob = (counts[char] + num_distinct * prob) / (
                        counts.total() + num_distinct
                    )
            log_probs.append(log(prob))
        return mean(log_probs)

    allowed = ["abab.org/a", "ba.org/"]
    blocked = ["abc.biz/cab"]
    unlabeled = ["abba.net/c", "zz"]
    df = pages(spark, [f"x://{url}" for url in allowed + blocked + unlabeled])
    rules = {"org/": "allow", "biz/": "block"}
    model = train_url_model(match_rules(df, rules), WittenBell(order=3))
    expected = [
        log_likelihood(url, blocked) - log_likelihood(url, allowed)
        for url in allowed + blocked + unlabeled
    ]
    assert collect_ordered_by_id(
        filter_urls(df, rules, model), "log_ratio"
    ) == pytest.approx(expected, abs=1e-5)


def test_model_classifies_urls_without_matching_rule(spark):
    rng = Random(5)
    keywords = {
        "allow": ("library", "journal", "museum"),
        "block": ("casino", "pills", "jackpot"),
    }

    def generate_urls(verdict, domain):
        names = (
            f"{rng.choice(keywords[verdict])}-{generate_text(rng, 1)}"
            for _ in range(150)
        )
        return [f"http://{name}.{domain}/{generate_text(rng, 1)}" for name in names]

    labeled_urls = generate_urls("allow", "org") + generate_urls("block", "biz")
    df = pages(
        spark,
        labeled_urls + generate_urls("allow", "net") + generate_urls("block", "net"),
    )
    verdicts = collect_ordered_by_id(
        filter_urls(df, {"org/": "allow", "biz/": "block"}), "verdict"
    )
    assert (
        verdicts[300:450].count("allow") > 140 and verdicts[450:].count("block") > 140
    )


def test_edge_case_urls_get_verdicts_and_single_class_model_defaults_to_allow(spark):
    urls = [
        None,
        "",
        "http://a.com/de/",
        "http://a.com/de/",
        "http://a.net/" + "x" * 1_000_000,
    ]
    df = add_dummy_columns(
        pages(spark, urls), "host", "path", "rule", "verdict", "text", "label"
    )
    verdicts = collect_ordered_by_id(filter_urls(df, URL_RULES), "verdict")
    assert verdicts == ["allow", "allow", "block", "block", "allow"]
    assert filter_urls(df.limit(0), {}).count() == 0
