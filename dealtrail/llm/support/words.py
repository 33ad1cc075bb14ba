"""Tokenize batches of text into words and n-grams, represented as 64-bit hashes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dealtrail.llm.support.ragged import (
    bounds_from_lengths,
    flatten_bytes,
    ranges,
    totals,
)

# Regex classes of the UTF-8 bytes that make up words, matched after ASCII lowercasing.
NOT_SPACE = rb"[^\x20\x09-\x0D]"
ALPHANUMERIC = rb"[0-9a-z\x80-\xFF]"
ASCII_ALPHANUMERIC = rb"[0-9a-z]"
PUNCTUATION = rb"[!-/:-@\[-`{-~\n]"

# Sentinels for the empty unigram context, the start-of-text context and the end-of-text token.
NO_HISTORY = np.uint64(0)
TEXT_START = np.uint64(1 << 62)
TEXT_END = np.uint64(1 << 63)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MIX = 0xBF58476D1CE4E5B9
SECOND_MIX = 0x94D049BB133111EB


class TokenizedBatch(NamedTuple):
    """The hashed words of a batch. ``starts`` and ``ends`` are byte offsets within each text."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ values >> 30
    values *= FIRST_MIX
    values ^= values >> 27
    values *= SECOND_MIX
    values ^= values >> 31
    return values


def split_words(
    texts: pa.Array | pa.ChunkedArray, *byte_classes: bytes
) -> TokenizedBatch:
    """Lowercase ASCII letters and split each text into maximal runs of a single byte class."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    content = data.tobytes()
    class_ids = np.frombuffer(
        content.translate(_build_byte_class_table(byte_classes)), np.uint8
    )
    in_word = class_ids > 0
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    bounds = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(bounds))
    return TokenizedBatch(
        _hash_spans(content, starts, ends),
        bounds,
        starts - text_starts,
        ends - text_starts,
    )


@cache
def _build_byte_class_table(byte_classes: tuple[bytes, ...]) -> bytes:
    """Build a table mapping each byte to its 1-based class id, or 0 if no class matches."""
    pattern = b"|".join(b"(%b)" % byte_class for byte_class in byte_classes) + b"|"
    return bytes(re.match(pattern, bytes([byte])).lastindex or 0 for byte in range(256))


def _hash_spans(content: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span from its length, its 8-byte chunks and their offsets."""
    windows = np.ndarray(len(content) + 1, "<u8", content + bytes(8), strides=(1,))
    lengths = ends - starts
    num_chunks = (lengths + 7) >> 3
    chunk_offsets = ranges(0, num_chunks) << 3
    excess_bytes = np.maximum(
        chunk_offsets + 8 - np.repeat(lengths, num_chunks), 0
    ).view(np.uint64)
    chunks = windows[np.repeat(starts, num_chunks) + chunk_offsets] << (
        excess_bytes << 3
    )
    chunk_hashes = mix64(chunks + chunk_offsets.view(np.uint64) * GOLDEN)
    return mix64(
        totals(chunk_hashes, bounds_from_lengths(num_chunks)) + lengths.view(np.uint64)
    )


def append_end_tokens(
    tokens: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``TEXT_END`` to each text and return the updated tokens and bounds."""
    terminated_tokens = np.insert(
        tokens.astype(np.uint64, copy=False), bounds[1:], TEXT_END
    )
    return terminated_tokens, bounds + np.arange(len(bounds))


def ngrams(tokens: np.ndarray, bounds: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token, for n from 1 to ``order``.

    N-grams near the start of a text are truncated to the available tokens.
    """
    text_starts = bounds[:-1][np.diff(bounds) > 0]
    context_hashes = np.full(len(tokens), NO_HISTORY)
    for _ in range(order):
        gram_hashes = mix64((context_hashes + 1) * GOLDEN + tokens)
        yield gram_hashes
        context_hashes = np.roll(gram_hashes, 1)
        context_hashes[text_starts] = TEXT_START
