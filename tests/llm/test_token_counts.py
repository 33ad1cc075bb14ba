"""Test the WordPiece longest-match automaton against naive greedy matching and the tokenizers library."""

from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordPiece
from tokenizers.pre_tokenizers import BertPreTokenizer

from dealtrail.llm.queries import WORD_PIECE_FILE, resolve_tokenizer_path
from dealtrail.llm.token_counts import WordPieceTokenizer, count_tokens
from tests.llm.corpus import (
    SYLLABLES,
    collect_ordered_by_id,
    create_numbered_documents,
    generate_text,
)

VOCAB_STRATEGY = st.sets(st.text("abc", min_size=1, max_size=4), max_size=14)


def count_tokens_greedy(word, initial_pieces, continuation_pieces):
    count = 0
    while word:
        matches = [
            piece
            for piece in (continuation_pieces if count else initial_pieces)
            if word.startswith(piece)
        ]
        if not matches:
            return 0
        word, count = word[max(map(len, matches)) :], count + 1
    return count


@settings(deadline=None, max_examples=500)
@given(VOCAB_STRATEGY, VOCAB_STRATEGY, st.lists(st.text("abc", max_size=12)))
def test_automaton_counts_match_greedy_tokenization(
    initial_pieces, continuation_pieces, words
):
    for continuations in (continuation_pieces, continuation_pieces | set("abc")):
        tokenizer = WordPieceTokenizer(initial_pieces, continuations)
        for word in (
            *words,
            *(prefix + suffix for prefix in initial_pieces for suffix in words),
        ):
            assert tokenizer.pieces_in(word) == count_tokens_greedy(
                word, initial_pieces, continuations
            )


def test_counts_match_tokenizers_library(spark, tmp_path):
    rng = Random(2)
    pieces = ["[UNK]", ".", *SYLLABLES[1:], *generate_text(rng, 80).split()]
    pieces += [
        f"##{piece}" for piece in (*SYLLABLES[:-1], *generate_text(rng, 80).split())
    ]
    vocab_path = tmp_path / "vocab.txt"
    vocab_path.write_text("\n".join(dict.fromkeys(pieces)), encoding="utf-8")
    reference_tokenizer = Tokenizer(
        WordPiece.from_file(str(vocab_path), max_input_chars_per_word=10_000)
    )
    reference_tokenizer.pre_tokenizer = BertPreTokenizer()
    edge_cases = (None, "", " \n", "de.fi,«go»\xa0hu$", "de" * 300)
    texts = [*edge_cases, *(generate_text(rng, 90) for _ in range(30))]
    encodings = reference_tokenizer.encode_batch([text or "" for text in texts])
    counts_df = count_tokens(
        create_numbered_documents(spark, texts),
        WordPieceTokenizer.from_list(vocab_path),
    )
    assert collect_ordered_by_id(counts_df, "n_words", "n_tokens", "n_unknown") == [
        (len(set(encoding.word_ids)), len(encoding), encoding.tokens.count("[UNK]"))
        for encoding in encodings
    ]


def test_loads_vocabulary_from_sentencepiece_model():
    tokenizer = WordPieceTokenizer.from_sentencepiece(
        resolve_tokenizer_path(WORD_PIECE_FILE)
    )
    words = ("token", "tokenization", "\U000e0000")
    assert [tokenizer.pieces_in(word) for word in words] == [1, 2, 0]
