"""Test integer packing, word hashing and batch sizing."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dealtrail.llm.support import ragged
from dealtrail.llm.support.batches import BATCH_BYTES, add_columns, map_batches
from dealtrail.llm.support.words import ALPHANUMERIC, split_words


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1)).map(sorted)))
def test_pack_unpack_round_trip(lists):
    values = np.array([value for sublist in lists for value in sublist], np.uint64)
    bounds = ragged.bounds_from_lengths([len(sublist) for sublist in lists])
    for pack, unpack in (
        (ragged.pack, ragged.unpack),
        (ragged.pack_sorted, ragged.unpack_sorted),
    ):
        unpacked_values, unpacked_bounds = unpack(pack(values, bounds))
        assert (unpacked_values.tolist(), unpacked_bounds.tolist()) == (
            values.tolist(),
            bounds.tolist(),
        )


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAé0 ,\n\x00", max_size=60), min_size=1))
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(texts, pa.string())[1:], ALPHANUMERIC)
    lowercased = ((text or "").encode().lower() for text in texts[1:])
    expected = [re.findall(ALPHANUMERIC + b"+", text) for text in lowercased]
    all_words = [word for doc_words in expected for word in doc_words]
    assert np.diff(words.bounds).tolist() == [len(doc_words) for doc_words in expected]
    assert (
        len(set(all_words))
        == len(set(words.hashes))
        == len(set(zip(all_words, words.hashes)))
    )


def test_long_word_hash_depends_on_every_character():
    texts = ["a" * pos + "b" + "a" * (40 - pos) for pos in range(41)]
    assert len(set(split_words(pa.array(texts), ALPHANUMERIC).hashes)) == 41


def test_udf_batch_size_stays_within_tolerance_of_byte_limit(spark):
    texts_df = spark.range(0, 200, numPartitions=1).selectExpr(
        "repeat(string(id), 20000) AS text"
    )
    with_size_df = add_columns(
        texts_df, lambda batch: [[batch.nbytes] * len(batch)], "size long", "text"
    )
    mapped_df = map_batches(texts_df, lambda batch: [[[batch.nbytes]]], "size long")
    assert (
        max(row.size for row in with_size_df.select("size").union(mapped_df).collect())
        < 1.1 * BATCH_BYTES
    )
