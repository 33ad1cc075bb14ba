"""License detection using the Dice coefficient between sets of word bigrams.

A license notice is a small part of a document, so each passage is compared separately. Sets of
n and m bigrams can only reach a coefficient t if the smaller is at least t / (2 - t) times the size
of the larger. This bound selects the candidate templates for a passage. It also filters out most
documents up front, because their full text shares too few bigrams with any template.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from dealtrail.errors import BadArgument
from dealtrail.llm.license_templates import LicenseTemplate, get_standard_templates
from dealtrail.llm.support import ragged
from dealtrail.llm.support.batches import add_columns
from dealtrail.llm.support.words import (
    ASCII_ALPHANUMERIC,
    TokenizedBatch,
    ngrams,
    split_words,
)

RESULT_SCHEMA = (
    "license string, similarity double, "
    "matches array<struct<license string, similarity double, start long, end long>>"
)
# Maps spelling variants to their canonical form.
SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "sublicence": "sublicense",
    "noderivs": "noderivatives",
    "https": "http",
}
# Delimiters for paragraphs, lines, sentences, and sentences within lines.
SEPARATORS = tuple(
    map(re.compile, (rb"\n[ \t\r]*\n", rb"\n", rb"[.!?]\s", rb"[.!?|]\s|\n"))
)
# Maximum number of consecutive non-template bigrams allowed within a run of template matches.
MAX_GAP = 10
MAX_TEMPLATE_CHARS = 20_000_000


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Add each row's license ``matches``, plus the best match's ``license`` and ``similarity``.

    Text is normalized to lowercase ASCII letters and digits with canonical spellings. Candidate
    passages are the full text, its paragraphs, lines and sentences, and runs of template bigrams.
    A passage matches the most similar template that reaches ``threshold`` and whose keywords it
    contains, with ties broken by license name. Matches are ranked by shared bigram count, then
    similarity, then position; where they overlap, the highest-ranked one is kept. ``start`` and
    ``end`` are zero-based character offsets.

    Rows are scanned independently, regardless of id. Text with no match, including null or empty
    text, gets an empty list and a null license and similarity. Long texts are not truncated,
    existing columns with these three names are replaced, and empty input produces empty output.
    """
    scanner = LicenseScanner(
        get_standard_templates() if templates is None else templates, threshold
    )
    scanner_bc = documents.sparkSession.sparkContext.broadcast(scanner)
    return add_columns(
        documents, lambda texts: scanner_bc.value.scan(texts), RESULT_SCHEMA, "text"
    )


class LicenseScanner:
    """License matcher backed by an inverted index from bigrams to templates."""

    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float):
        if (
            not 0 < threshold <= 1
            or sum(len(t.text) for t in templates) > MAX_TEMPLATE_CHARS
        ):
            raise BadArgument(
                "the threshold is outside (0, 1], or the templates are too large"
            )
        templates = sorted(templates)
        _, bigrams, bounds = _extract_bigrams(
            pa.array([t.text for t in templates], pa.string())
        )
        postings = pd.DataFrame(
            {"gram": bigrams, "template": ragged.parent_indices(bounds)}
        )
        postings = postings.drop_duplicates().sort_values("gram")
        self._names = [t.license for t in templates]
        self._threshold = threshold
        self._grams = pd.Index(postings["gram"].unique())
        self._holders = postings["template"].to_numpy()
        self._lists = ragged.run_bounds(postings["gram"].to_numpy())
        self._sizes = np.bincount(self._holders, minlength=len(templates))
        self._least_ratio = threshold / (2 - threshold) - 1e-9
        keywords, _, _ = _extract_bigrams(
            pa.array([t.key_words for t in templates], pa.string())
        )
        self._key_words = [
            set(hashes.tolist())
            for hashes in np.split(keywords.hashes, keywords.bounds[1:-1])
        ]

    def scan(self, texts: pa.Array) -> list:
        """Scan a batch of texts and return the ``RESULT_SCHEMA`` columns."""
        words, bigrams, bounds = _extract_bigrams(texts)
        bigram_ids = self._grams.get_indexer(bigrams)
        matches_by_row = [[] for _ in range(len(texts))]
        for row, template_ids in self._candidates(bigram_ids, bounds):
            word_slice, bigram_slice = slice(*words.bounds[row : row + 2]), slice(
                *bounds[row : row + 2]
            )
            word_columns = (
                column[word_slice]
                for column in (words.hashes, words.starts, words.ends)
            )
            text = _TokenizedText(
                texts[row].as_py().encode(),
                *word_columns,
                bigrams[bigram_slice],
                bigram_ids[bigram_slice],
            )
            matches_by_row[row] = self._matches(text, template_ids)
        best = [matches[0] if matches else (None, None) for matches in matches_by_row]
        return [
            [match[0] for match in best],
            [match[1] for match in best],
            matches_by_row,
        ]

    def _templates_of(self, bigram_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up bigrams in the index and return the input position and template id of each hit."""
        counts = self._lists[bigram_ids + 1] - self._lists[bigram_ids]
        template_ids = self._holders[ragged.ranges(self._lists[bigram_ids], counts)]
        return np.repeat(np.arange(len(bigram_ids)), counts), template_ids

    def _candidates(
        self, bigram_ids: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (row index, template ids) where enough bigrams overlap for a passage to match."""
        hits = np.unique(
            (ragged.parent_indices(bounds) << 32 | bigram_ids)[bigram_ids >= 0]
        )
        hit_indices, template_ids = self._templates_of(hits & 0xFFFFFFFF)
        pairs, overlaps = np.unique(
            hits[hit_indices] >> 32 << 32 | template_ids, return_counts=True
        )
        pairs = pairs[overlaps >= self._least_ratio * self._sizes[pairs & 0xFFFFFFFF]]
        for start, end in pairwise(ragged.run_bounds(pairs >> 32)):
            yield pairs[start] >> 32, pairs[start:end] & 0xFFFFFFFF

    def _matches(self, text: _TokenizedText, template_ids: np.ndarray) -> list[tuple]:
        positions = np.flatnonzero(text.known >= 0)
        hit_indices, hit_templates = self._templates_of(text.known[positions])
        hits = {
            template_id: positions[hit_indices[hit_templates == template_id]]
            for template_id in template_ids
        }
        min_overlap = self._least_ratio * self._sizes[template_ids].min()
        candidates = []
        for start, end in text.passages(hits.values()):
            if np.diff(np.searchsorted(positions, (start, end))) >= min_overlap:
                similarity, overlap, template_id = self._most_similar(
                    text, start, end, hits
                )
                if similarity >= self._threshold:
                    candidates.append((-overlap, -similarity, start, end, template_id))
        covered = np.zeros(len(text.grams), bool)
        matches = []
        for _, neg_similarity, start, end, template_id in sorted(candidates):
            if not covered[start:end].any():
                covered[start:end] = True
                matches.append(
                    (
                        self._names[template_id],
                        -neg_similarity,
                        *text.characters(start, end),
                    )
                )
        return matches

    def _most_similar(
        self, text: _TokenizedText, start: int, end: int, hits: dict[int, np.ndarray]
    ) -> tuple[float, int, int]:
        passage_size = len(set(text.grams[start:end].tolist()))
        best = (0.0, 0, -1)
        words = set(text.words[start : end + 1].tolist())
        for template_id, positions in hits.items():
            template_size = int(self._sizes[template_id])
            sizes_compatible = min(
                passage_size, template_size
            ) >= self._least_ratio * max(passage_size, template_size)
            if sizes_compatible and self._key_words[template_id] <= words:
                passage_hits = positions[
                    slice(*np.searchsorted(positions, (start, end)))
                ]
                overlap = len(set(text.grams[passage_hits].tolist()))
                if 2 * overlap / (passage_size + template_size) > best[0]:
                    best = (
                        2 * overlap / (passage_size + template_size),
                        overlap,
                        template_id,
                    )
        return best


@dataclass
class _TokenizedText:
    """A tokenized text. Bigram ``i`` spans words ``i`` and ``i + 1``; ``known[i]`` is -1 if unindexed."""

    content: bytes
    words: np.ndarray
    word_starts: np.ndarray
    word_ends: np.ndarray
    grams: np.ndarray
    known: np.ndarray

    def passages(self, template_hits: Iterable[np.ndarray]) -> set[tuple[int, int]]:
        """Return the bigram ranges to compare against templates."""
        spans = {(0, len(self.grams))}
        for separator in SEPARATORS:
            offsets = [match.end() for match in separator.finditer(self.content)]
            word_bounds = np.searchsorted(
                self.word_starts, [0, *offsets, len(self.content)]
            ).tolist()
            spans.update(
                (start, end - 1)
                for start, end in pairwise(word_bounds)
                if end > start + 1
            )
        for positions in template_hits:
            runs = np.split(
                positions, np.flatnonzero(np.diff(positions) > MAX_GAP + 1) + 1
            )
            spans.update((run[0], run[-1] + 1) for run in runs)
        return spans

    def characters(self, start: int, end: int) -> list[int]:
        """Convert a bigram range to start and end character offsets."""
        offsets = np.array([self.word_starts[start], self.word_ends[end]])
        return (offsets - np.searchsorted(self._continuation_bytes, offsets)).tolist()

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(self.content, np.uint8) >> 6 == 0b10)


def _extract_bigrams(texts: pa.Array) -> tuple[TokenizedBatch, np.ndarray, np.ndarray]:
    """Tokenize and normalize spelling; return the words, bigrams and per-text bigram bounds."""
    words = split_words(texts, ASCII_ALPHANUMERIC)
    spellings = split_words(
        pa.array(map(" ".join, SPELLING_VARIANTS.items())), ASCII_ALPHANUMERIC
    )
    for variant, canonical in spellings.hashes.reshape(-1, 2):
        words.hashes[words.hashes == variant] = canonical
    _, bigrams = ngrams(words.hashes, words.bounds, 2)
    counts = np.maximum(np.diff(words.bounds) - 1, 0)
    return (
        words,
        bigrams[ragged.ranges(words.bounds[:-1] + 1, counts)],
        ragged.bounds_from_lengths(counts),
    )
