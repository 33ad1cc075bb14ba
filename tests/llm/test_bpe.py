"""Test the linear-time BPE encoder against rank-based merging and the tokenizers library."""

from array import array
from itertools import pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dealtrail.errors import BadArgument
from dealtrail.functions.frames import create_literal_df
from dealtrail.llm.bpe import BytePairTokenizer, decode, encode, round_trip
from dealtrail.llm.queries import BYTE_PAIR_FILE, read_table, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_numbered_documents,
)

FRAGMENTS = (
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "'s",
    "'LL",
    "the",
    "aa",
    "==",
    "00",
    "<|endoftext|>",
)


@pytest.fixture(scope="module")
def tokenizer():
    return BytePairTokenizer.from_file(resolve_tokenizer_path(BYTE_PAIR_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_PAIR_FILE)))


def encode_token_ids(tokenizer, text):
    return array("I", tokenizer.encode(text)).tolist()


@pytest.mark.parametrize("seed", range(30))
def test_encoding_matches_rank_based_bpe_for_random_merges(seed):
    rng = Random(seed)
    tokens = [bytes([byte]) for byte in range(256)]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices([97, 97, 98, *range(256, len(tokens))], k=2)
        if (merged := tokens[left] + tokens[right]) not in tokens and len(merged) < 7:
            tokens.append(merged)
            merges.append((left, right))
    tokenizer = BytePairTokenizer(tokens, merges)
    for _ in range(200):
        text = "".join(rng.choices("aab", k=rng.randint(1, 24)))
        ids = list(text.encode())
        while candidates := [
            (merges.index(pair), pos)
            for pos, pair in enumerate(pairwise(ids))
            if pair in merges
        ]:
            rank, pos = min(candidates)
            ids[pos : pos + 2] = [256 + rank]
        assert encode_token_ids(tokenizer, text) == ids


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
def test_token_ids_match_library_for_arbitrary_text(tokenizer, library, text):
    assert (
        encode_token_ids(tokenizer, text)
        == library.encode(text, add_special_tokens=False).ids
    )


def test_tokenization_matches_library_across_code_points(tokenizer, library):
    code_points = [*range(0xD800), *range(0xE000, 0x20000), *range(0x20000, 0x40000, 7)]
    texts = [f"{chr(code_point)}'s {chr(code_point)}\n" for code_point in code_points]
    expected = library.encode_batch_fast(texts, add_special_tokens=False)
    assert [
        text
        for text, encoding in zip(texts, expected)
        if encode_token_ids(tokenizer, text) != encoding.ids
    ] == []


@pytest.mark.parametrize("packed", [False, True])
def test_encode_decode_round_trip(spark, small_tables, tokenizer, library, packed):
    corpus_texts = collect_ordered_by_id(
        read_table(spark, small_tables, "documents"), "text"
    )
    texts = [*EDGE_CASE_TEXTS, "ab" * 50_000, *corpus_texts]
    result_df = round_trip(create_numbered_documents(spark, texts), tokenizer, packed)
    two_step_df = decode(
        encode(create_numbered_documents(spark, texts), tokenizer, packed), tokenizer
    )
    assert collect_ordered_by_id(
        two_step_df, *result_df.columns
    ) == collect_ordered_by_id(result_df, *result_df.columns)
    expected = [
        library.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert collect_ordered_by_id(result_df, "n_tokens", "token_ids", "decoded") == [
        (len(ids), array("I", ids).tobytes() if packed else ids, text or "")
        for ids, text in zip(expected, texts)
    ]


def test_decoding_matches_library_for_truncated_utf8_and_unknown_ids(
    spark, tokenizer, library
):
    id_lists = [encode_token_ids(tokenizer, "a👩")[:-1], [50256, 99_999, 64], [], None]
    encoded_df = create_literal_df(
        spark, enumerate(id_lists), "doc_id long, token_ids array<int>"
    )
    decoded_df = decode(encoded_df, tokenizer)
    expected = [
        library.decode(ids or [], skip_special_tokens=False) for ids in id_lists
    ]
    assert collect_ordered_by_id(decoded_df, "decoded") == expected


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(BadArgument):
        BytePairTokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
