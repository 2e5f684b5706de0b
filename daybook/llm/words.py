"""Split a batch of texts into words and hash them without creating a Python object per word."""

import string

import numpy as np
import pyarrow as pa

from daybook.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _make_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lower-cases A-Z and maps separators to spaces."""
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


SPLIT_ON_WHITESPACE = _make_translation_table(string.whitespace)
SPLIT_ON_PUNCTUATION = _make_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)


class WordBatch:
    """A batch of texts split into words, with A-Z lower-cased. Null texts yield no words.

    Text ``i`` has ``counts[i]`` words, which start at ``offsets[i]`` in ``hashes``.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        split_table: bytes = SPLIT_ON_WHITESPACE,
    ):
        data, text_offsets = flatten_bytes(texts)
        buffer = memoryview(data)
        bounds = text_offsets.tolist()
        # Spaces separate the texts and pad the end so 8-byte reads in the last word stay in bounds.
        parts = [
            b"",
            *(buffer[start:end] for start, end in zip(bounds, bounds[1:])),
            b" " * 8,
        ]
        self._data = np.frombuffer(b" ".join(parts).translate(split_table), np.uint8)
        in_word = self._data != _SPACE
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = self._edges[::2]
        self.offsets = np.searchsorted(
            starts, text_offsets + np.arange(len(text_offsets))
        )
        self.counts = np.diff(self.offsets)
        self.hashes = _hash_spans(self._data, starts, self._edges[1::2] - starts)

    def spellings(self, positions: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given positions."""
        words_and_gaps = to_binary_array(
            self._data, np.append(self._edges, len(self._data))
        )
        return words_and_gaps.take(2 * positions)


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, max_n: int
) -> list[np.ndarray]:
    """Return the hash of the n-gram ending at each word, for n = 1 to ``max_n``.

    N-grams with too few preceding words are padded with a start-of-text marker.
    """
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    ngrams = [hashes]
    while len(ngrams) < max_n:
        rolling_hashes = np.roll(ngrams[-1], 1)
        rolling_hashes[text_starts] = GOLDEN_GAMMA
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += hashes
        ngrams.append(rolling_hashes)
    return ngrams


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash the full contents of each span in 8-byte chunks."""
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_chunk(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (chunks[pos] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_chunk(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    spans = np.repeat(long_spans, tail_counts)
    byte_offsets = 8 * concat_ranges(1, tail_counts)
    tail_hashes = hash_chunk(
        starts[spans] + byte_offsets, lengths[spans] - byte_offsets
    )
    hashes[long_spans] = mix64(
        hashes[long_spans]
        + np.add.reduceat(tail_hashes, lengths_to_offsets(tail_counts)[:-1])
    )
    return hashes
