"""Tests for the executor-side helpers against pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm.arrays import (
    SortedHashIndex,
    batch_slices,
    lengths_to_offsets,
    encode_varints,
    decode_varints,
)
from daybook.llm.frames import bounded_sample
from daybook.llm.words import SPLIT_ON_PUNCTUATION, SPLIT_ON_WHITESPACE, WordBatch

UINT64_STRATEGY = st.integers(0, 2**64 - 1)
quick_settings = settings(deadline=None, database=None, max_examples=60)


@quick_settings
@given(st.lists(st.lists(UINT64_STRATEGY)))
def test_varint_encoding_round_trips(rows):
    values = np.array(sum(rows, []), np.uint64)
    offsets = lengths_to_offsets([len(row) for row in rows])
    decoded, decoded_offsets = decode_varints(encode_varints(values, offsets))
    assert (decoded.tolist(), decoded_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )


@quick_settings
@given(st.sets(UINT64_STRATEGY), st.lists(UINT64_STRATEGY))
def test_sorted_hash_index_finds_exactly_the_indexed_keys(keys, extra_probes):
    keys = sorted(keys)
    probes = extra_probes + keys
    probe_indices, key_indices = SortedHashIndex(np.array(keys, np.uint64)).find(
        np.array(probes, np.uint64)
    )
    expected = [
        (i, keys.index(probe)) for i, probe in enumerate(probes) if probe in keys
    ]
    assert list(zip(probe_indices, key_indices)) == expected


@quick_settings
@given(
    st.lists(st.none() | st.text("aB9_É\x00\x0b\x1f \n.") | st.text("ab", min_size=7))
)
def test_word_batch_tokenizes_and_hashes_words(texts):
    patterns = {
        SPLIT_ON_WHITESPACE: rb"[^ \t-\r]+",
        SPLIT_ON_PUNCTUATION: rb"[0-9a-z\x80-\xff]+",
    }
    for split_mode, pattern in patterns.items():
        expected = [
            re.findall(pattern, (text or "").encode().lower()) for text in texts
        ]
        batch = WordBatch(pa.array(texts, pa.string()), split_mode)
        all_words = sum(expected, [])
        assert batch.counts.tolist() == [len(words) for words in expected]
        assert batch.spellings(np.arange(len(all_words))).to_pylist() == all_words
        assert (
            len(set(zip(all_words, batch.hashes)))
            == len(set(all_words))
            == len(set(batch.hashes))
        )


def test_oversized_row_gets_its_own_batch():
    assert list(batch_slices(np.array([2, 2, 9, 1, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(0, 5000, 1, n_partitions), 40, "id")
        for n_partitions in (1, 7)
    )
    assert len(first) == 40 and first.equals(second)
    assert len(bounded_sample(spark.range(30), 40, "id")) == 30
