"""URL filtering with explicit allow/block rules and a fallback classifier for unmatched URLs.

Two character-level variable-order Markov models are trained, one on URLs that the rules allow and
one on URLs they block. Their per-character log-likelihood ratio is calibrated on held-out URLs to
give a block probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtrail.errors import BadArgument
from dealtrail.llm.support import byte_models, ragged
from dealtrail.llm.support.byte_models import NgramLevel, LikelihoodRatio
from dealtrail.llm.support.training import (
    Classifier,
    SampleLimit,
    fit,
    compute_text_sizes,
)

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class WittenBell:
    """Byte n-gram models that interpolate over all contexts shorter than ``order`` bytes.

    The more distinct bytes observed after a context, the less weight that context gets.
    """

    order: int = 8

    def __post_init__(self):
        byte_models.validate_order(self.order)

    def ngrams(self, texts: pa.Array) -> np.ndarray:
        """Return the byte n-grams of the URLs."""
        return byte_models.byte_ngrams(*ragged.flatten_bytes(texts), self.order)[0]

    def smooth(self, ngrams: np.ndarray, counts: np.ndarray) -> Iterator[NgramLevel]:
        """Yield raw counts for each order; each observed n-gram adds one to the backoff weight."""
        for length in range(self.order, 0, -1):
            yield NgramLevel(length, ngrams, counts, np.sign(counts))
            ngrams, counts = byte_models.sum_ngram_counts(
                byte_models.ngram_suffixes(ngrams, length - 1), counts
            )

    def evidence(self, model: LikelihoodRatio, texts: pa.Array) -> np.ndarray:
        """Return each URL's blocked vs. allowed log-likelihood ratio, averaged per byte."""
        ngrams, bounds = byte_models.byte_ngrams(
            *ragged.flatten_bytes(texts), self.order
        )
        return np.bincount(ragged.parent_indices(bounds), model.of(ngrams)) / np.diff(
            bounds
        )


def match_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the longest matching ``rule`` and its ``verdict``.

    ``rules`` maps a lower-case host and path prefix, such as ``example.org/es/``, to allow or
    block. A rule matches its host and all subdomains; ties in length go to the rule with the
    longer host. Hosts are lower-cased (ASCII only). A URL that is null or lacks ``://`` has an
    empty host and path. If no rule matches, rule and verdict are null.
    """
    if any(
        "/" not in rule or verdict not in (ALLOW, BLOCK)
        for rule, verdict in rules.items()
    ):
        raise BadArgument(f"a rule is HOST/PATH with the verdict {ALLOW} or {BLOCK}")
    url = F.coalesce("url", F.lit(""))
    host = F.translate(
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )
    parsed = pages.withColumns(
        {"host": host, "path": F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2)}
    )
    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule), rule.index("/")), reverse=True
    )
    longest_match = F.coalesce(
        *(F.when(_fits(rule), rule) for rule in sorted_rules),
        F.lit(None).cast("string"),
    )
    is_blocked = F.col("rule").isin([rule for rule in rules if rules[rule] == BLOCK])
    verdict = F.when(is_blocked, BLOCK).when(F.col("rule").isNotNull(), ALLOW)
    return parsed.withColumn("rule", longest_match).withColumn("verdict", verdict)


def train_url_model(
    examples: DataFrame,
    method: WittenBell = WittenBell(),
    bound: SampleLimit = SampleLimit(),
) -> Classifier:
    """Train on a sample, capped by ``bound``, of rows with ``host``, ``path`` and ``verdict``.

    Rows without a verdict are ignored and duplicates count once. If either verdict has no
    examples, the model allows everything.
    """
    urls = examples.select(
        _concat_host_and_path().alias("text"),
        (F.col("verdict") == BLOCK).alias("label"),
    )
    return fit(method, urls, compute_text_sizes(urls, "label"), bound)


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    model: Classifier | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Assign a verdict to every row as in ``match_rules``, including duplicates and null URLs.

    Also adds the model's ``log_ratio`` and ``block_chance``. A URL that matches no rule is blocked
    if ``block_chance >= threshold``. If ``model`` is omitted, one is trained on the rows that match
    a rule. Long URLs are not truncated, existing columns with the same names as the added ones are
    overwritten, and empty input returns an empty DataFrame.
    """
    labelled = match_rules(pages, rules)
    scored = (model or train_url_model(labelled)).apply(
        labelled, _concat_host_and_path(), "log_ratio", "block_chance"
    )
    predicted_verdict = F.when(F.col("block_chance") >= threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored.withColumn("verdict", F.coalesce("verdict", predicted_verdict))


def _concat_host_and_path() -> Column:
    return F.concat_ws("", "host", "path")


def _fits(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    host_matches = F.concat(F.lit("."), "host").endswith(f".{host}")
    return host_matches & F.col("path").startswith(slash + path)
