"""Linear-time byte-pair encoding (BPE), and decoding.

Merging by rank yields the unique token sequence in which all adjacent pairs are compatible, meaning
that encoding a pair's bytes in isolation reproduces the pair. Each prefix of a text therefore has
exactly one last token. An Aho-Corasick automaton finds the tokens that are suffixes of each prefix.
The encoder stores the one compatible with the preceding token, then backtracks to recover the ids.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Mapping, Sequence
from functools import cache, cached_property
from itertools import chain
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers, pre_tokenizers

from dealtrail.errors import BadArgument
from dealtrail.llm.support.batches import add_columns
from dealtrail.llm.support.memo import MemoCache
from dealtrail.llm.support.ragged import (
    to_binary_column,
    bounds_from_lengths,
    flatten_bytes,
)

# Pre-tokenization regex used by byte-level tokenizers. Merges never cross piece boundaries.
PRETOKENIZE_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to their own code point in a tokenizer file. The rest are remapped from U+0100 up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
TOKEN_ID_DTYPE = np.dtype("<u4")


def encode(
    documents: DataFrame, tokenizer: BytePairTokenizer, packed: bool = False
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` to every row, regardless of id and including duplicates.

    Token ids are an array or, if ``packed`` is set, a binary value of little-endian unsigned 32-bit
    integers, as expected by training data loaders. Null or empty text yields no tokens, and text
    is never truncated. Existing output columns are overwritten. Empty input produces empty output.
    """
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)
    return add_columns(
        documents,
        lambda texts: tokenizer_bc.value.encode_batch(texts, packed),
        _token_ids_schema(packed),
        "text",
    )


def decode(df: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Decode ``token_ids``, in array or packed format, into a ``decoded`` text column.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)
    return add_columns(
        df,
        lambda ids: [tokenizer_bc.value.decode_batch(ids)],
        "decoded string",
        "token_ids",
    )


def round_trip(
    documents: DataFrame, tokenizer: BytePairTokenizer, packed: bool = False
) -> DataFrame:
    """Apply ``encode`` and then ``decode``, using one Python worker per task instead of two."""
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_and_decode(texts: pa.Array) -> list:
        counts, ids = tokenizer_bc.value.encode_batch(texts, packed)
        return [counts, ids, tokenizer_bc.value.decode_batch(ids)]

    return add_columns(
        documents,
        encode_and_decode,
        f"{_token_ids_schema(packed)}, decoded string",
        "text",
    )


def _token_ids_schema(packed: bool) -> str:
    return f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}"


def _flatten_token_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if pa.types.is_list(column.type):
        ids = column.flatten().fill_null(-1).to_numpy().astype(TOKEN_ID_DTYPE)
        return ids, bounds_from_lengths(column.value_lengths().fill_null(0).to_numpy())
    data, offsets = flatten_bytes(column)
    return data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize


class BytePairTokenizer:
    """Byte-level BPE tokenizer built from tokens by id, id pairs in merge order and special tokens."""

    def __init__(
        self,
        tokens: Sequence[bytes],
        merges: Sequence[tuple[int, int]],
        special_tokens: Mapping[str, int] | None = None,
    ):
        self.tokens = list(tokens)
        self._special = dict(special_tokens or {})
        vocab = {token: token_id for token_id, token in enumerate(tokens)}
        self._pair_ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._origins = {
            vocab[tokens[left] + tokens[right]]: (rank, left, right)
            for rank, (left, right) in enumerate(merges)
        }
        self._origins |= {
            vocab[token]: (-1, -1, -1) for token in vocab if len(token) == 1
        }
        merges_in_order = all(
            token_id in self._origins and self._origins[token_id][0] < rank
            for pair, rank in self._pair_ranks.items()
            for token_id in pair
        )
        if len(self._origins) != 256 + len(merges) or not merges_in_order:
            raise BadArgument(
                "every byte needs a token, and every merge must make a new one"
            )

    @classmethod
    def from_file(cls, path: str | Path) -> BytePairTokenizer:
        """Load a plain byte-level BPE tokenizer from a Hugging Face ``tokenizers`` JSON file."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        non_printable = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
        byte_decoder = dict(enumerate(non_printable, 0x100))
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        regular_tokens = vocab.keys() - special_tokens.keys()
        tokens = {
            vocab[token]: token.translate(byte_decoder).encode("latin-1")
            for token in regular_tokens
        }
        tokens |= {token_id: text.encode() for text, token_id in special_tokens.items()}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        return cls(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
            [(vocab[left], vocab[right]) for left, right in pairs],
            special_tokens,
        )

    def encode_batch(
        self, texts: pa.Array, packed: bool
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the token count and token ids for each text."""
        encoded = [self.encode(text or "") for text in texts.to_pylist()]
        counts = (
            np.array([len(ids) for ids in encoded], np.int64) // TOKEN_ID_DTYPE.itemsize
        )
        ids = np.frombuffer(b"".join(encoded), TOKEN_ID_DTYPE)
        bounds = bounds_from_lengths(counts)
        if packed:
            return counts, to_binary_column(ids, bounds)
        return counts, pa.ListArray.from_arrays(bounds, ids.view("<i4"))

    def decode_batch(self, column: pa.Array) -> list[str]:
        """Decode each sequence of token ids, in array or packed format, to text."""
        ids, bounds = _flatten_token_ids(column)
        data, offsets = flatten_bytes(
            self._spellings.take(np.minimum(ids, len(self.tokens)))
        )
        contents = to_binary_column(data, offsets[bounds]).to_pylist()
        return [content.decode(errors="replace") for content in contents]

    def encode(self, text: str) -> bytes:
        """Encode text as packed token ids, mapping special tokens directly to their ids."""
        encoded = []
        for index, part in enumerate(self._around_special.split(text)):
            if index % 2:
                encoded.append(array("I", [self._special[part]]).tobytes())
            else:
                encoded += map(self._piece_ids.__getitem__, _pretokenize(part))
        return b"".join(encoded)

    def _encode_piece(self, piece: str) -> bytes:
        content = piece.encode().decode("latin-1")
        is_compatible = self._fits
        last_tokens: list[int | None] = [None] * len(content)
        for end, (token_id, length) in self._automaton.iter(content):
            if last_tokens[end] is None and (
                length > end or is_compatible[last_tokens[end - length], token_id]
            ):
                last_tokens[end] = token_id
        ids, end = array("I"), len(content) - 1
        while end >= 0:
            ids.append(last_tokens[end])
            end -= len(self.tokens[last_tokens[end]])
        return ids[::-1].tobytes()

    def _compatible(
        self, pair: tuple[int, int], rank_limit: float = float("inf")
    ) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the boundary of two tokens.

        Undoes both tokens' merges in reverse order and checks each pair adjacent at the boundary.
        """
        left, right = pair
        while self._pair_ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the boundary merge takes precedence.
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Automaton matching only reachable tokens, as earlier merges can make some unreachable."""
        automaton = ahocorasick.Automaton()
        reachable = set()
        for token_id in sorted(self._origins, key=self._origins.get):
            rank, *pair = self._origins[token_id]
            if rank < 0 or reachable.issuperset(pair) and self._compatible(pair, rank):
                reachable.add(token_id)
                content = self.tokens[token_id]
                automaton.add_word(content.decode("latin-1"), (token_id, len(content)))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _spellings(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing empty entry for unknown ids."""
        return pa.array([*self.tokens, b""])

    @cached_property
    def _around_special(self) -> regex.Pattern:
        longest_first = sorted(self._special, key=len, reverse=True)
        return regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    @cached_property
    def _piece_ids(self) -> MemoCache:
        return MemoCache(self._encode_piece)

    @cached_property
    def _fits(self) -> MemoCache:
        return MemoCache(self._compatible)


def _pretokenize(text: str) -> list[str]:
    """Split text as ``tokenizers`` does, falling back to its slower splitter only in rare cases."""
    if _find_regex_mismatch_chars().isdisjoint(text):
        return PRETOKENIZE_PATTERN.findall(text)
    splitter = pre_tokenizers.Split(Regex(PRETOKENIZE_PATTERN.pattern), "isolated")
    return [piece for piece, _ in splitter.pre_tokenize_str(text)]


@cache
def _find_regex_mismatch_chars() -> frozenset[str]:
    """Return newer Unicode letters and digits that only one of the two regex engines recognises."""
    characters = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x40000))))
    non_alnum_pattern = r"[^\p{L}\p{N}]+"
    tokenizers_alnum = normalizers.Replace(Regex(non_alnum_pattern), "").normalize_str(
        characters
    )
    return frozenset(regex.sub(non_alnum_pattern, "", characters)).symmetric_difference(
        tokenizers_alnum
    )


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise BadArgument(
            "only byte-level BPE without normalisation or affixes is supported"
        )
