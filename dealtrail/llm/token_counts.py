"""Count greedy WordPiece tokens without materializing them.

Implements LinMaxMatch from Song et al., "Fast WordPiece Tokenization" (2021). When the vocabulary
trie has no edge for the next character, matching resumes through a failure link, and a precomputed
count gives the number of tokens completed at that point. No character is read twice.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path
from struct import Struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from dealtrail.llm.support.batches import add_columns
from dealtrail.llm.support.memo import MemoCache
from dealtrail.llm.support.ragged import totals

# After splitting on whitespace, each punctuation mark and ASCII symbol counts as a separate word.
PUNCTUATION_CHARS = r"\p{P}!-/:-@\[-`{-~"
WORD_PATTERN = regex.compile(f"[^{PUNCTUATION_CHARS}]+|[{PUNCTUATION_CHARS}]")
COUNTS_STRUCT = Struct("=3q")
# Trie roots for word-initial and continuation pieces, and the sentinel for a missing node.
FIRST, LATER, NOWHERE = 0, 1, -1


def count_tokens(documents: DataFrame, tokenizer: WordPieceTokenizer) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` to all rows, even duplicates and null ids.

    A word that can't be tokenized counts as one unknown token. There is no limit on word or text
    length. All three counts are 0 for null or blank text. Existing columns with these names are
    overwritten, and empty input produces empty output.
    """
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)
    columns = "n_words long, n_tokens long, n_unknown long"
    return add_columns(
        documents, lambda texts: tokenizer_bc.value.count(texts).T, columns, "text"
    )


class WordPieceTokenizer:
    """A longest-match automaton over word-initial (``first``) and ``continuation`` pieces."""

    def __init__(self, first: Iterable[str], continuation: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(FIRST, piece) for piece in first}
        terminal_nodes |= {self._insert(LATER, piece) for piece in continuation}
        self._links, self._pops = [NOWHERE] * len(self._edges), [0] * len(self._edges)
        queue = deque((FIRST, LATER))
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                if node in terminal_nodes:
                    self._links[node], self._pops[node] = LATER, 1
                else:
                    self._links[node], pops = self._walk(self._links[parent], character)
                    self._pops[node] = self._pops[parent] + pops
                queue.append(node)

    @classmethod
    def from_list(cls, path: str | Path) -> WordPieceTokenizer:
        """Load a vocabulary file with one piece per line; ``##`` marks continuation pieces."""
        pieces = Path(path).read_text(encoding="utf-8").split("\n")
        continuation = [piece[2:] for piece in pieces if piece.startswith("##")]
        return cls(
            [piece for piece in pieces if not piece.startswith("##")], continuation
        )

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> WordPieceTokenizer:
        """Load a SentencePiece vocabulary; any single-character piece may also start a word."""
        model = SentencePieceProcessor(model_file=str(path))
        pieces = [
            model.id_to_piece(piece_id)
            for piece_id in range(len(model))
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        ]
        continuation = [piece for piece in pieces if not piece.startswith("▁")]
        first = [piece[1:] for piece in pieces if piece.startswith("▁")]
        return cls(
            first + [piece for piece in continuation if len(piece) == 1], continuation
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return one row of word, token and unknown-word counts per text."""
        chunks = pc.utf8_split_whitespace(texts.fill_null(""))
        encoded = chunks.flatten().dictionary_encode()
        packed = b"".join(
            map(self._chunk_counts.__getitem__, encoded.dictionary.to_pylist())
        )
        counts = np.frombuffer(packed, np.int64).reshape(-1, 3)
        return totals(counts[encoded.indices.to_numpy()], chunks.offsets.to_numpy())

    def pieces_in(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if it can't be tokenized."""
        node, num_pieces = self._walk(FIRST, word)
        while node > LATER:
            node, num_pieces = self._links[node], num_pieces + self._pops[node]
        return num_pieces if node == LATER else 0

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _walk(self, node: int, characters: str) -> tuple[int, int]:
        """Traverse the trie from ``node``; return the final node and the completed piece count."""
        edges, num_pieces = self._edges, 0
        for character in characters:
            while node != NOWHERE and character not in edges[node]:
                node, num_pieces = self._links[node], num_pieces + self._pops[node]
            if node == NOWHERE:
                break
            node = edges[node][character]
        return node, num_pieces

    def _count_chunk(self, chunk: str) -> bytes:
        piece_counts = [self.pieces_in(word) for word in WORD_PATTERN.findall(chunk)]
        num_unknown = piece_counts.count(0)
        return COUNTS_STRUCT.pack(
            len(piece_counts), sum(piece_counts) + num_unknown, num_unknown
        )

    @cached_property
    def _chunk_counts(self) -> MemoCache:
        return MemoCache(self._count_chunk)
