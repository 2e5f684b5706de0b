"""Weighted MinHash signatures of shingle sets, based on Christiani, "DartMinHash" (2020).

A shingle that occurs w times is expanded into w unit cells. Each cell's hash seeds an infinite
stream of pseudorandom samples (darts), each with an arrival time and a signature coordinate. A
text's signature holds the earliest dart per coordinate, so the probability that two texts agree
in a coordinate equals their weighted Jaccard similarity.
"""

import numpy as np
import pyarrow as pa

from daybook.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_row_indices,
    concat_ranges,
    runs,
)
from daybook.llm.words import WordBatch, ngram_hashes


def hash_shingle_cells(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated cell hashes of all texts and the total weight of each text.

    A text shorter than a shingle counts as one shingle. Texts with no words share a sentinel shingle.
    """
    words = WordBatch(texts)
    hashes_by_end = ngram_hashes(words.hashes, words.offsets, shingle_words)[-1]
    weights = np.maximum(words.counts - shingle_words + 1, 1)
    starts = np.where(words.counts > 0, words.offsets[1:] - weights, len(hashes_by_end))
    shingles = np.append(hashes_by_end, GOLDEN_GAMMA)[concat_ranges(starts, weights)]

    text_shingle_keys = (
        shingles + lengths_to_row_indices(weights).view(np.uint64) * GOLDEN_GAMMA
    )
    order = np.argsort(text_shingle_keys)
    occurrence = np.empty(len(shingles), np.uint64)
    occurrence[order] = concat_ranges(0, runs(text_shingle_keys[order])[1])
    return mix64(shingles + occurrence), weights


def dart_minhash_signatures(
    cells: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return each text's earliest dart arrival time in each of ``num_hashes`` coordinates.

    Darts are generated in batches that double in size. A cell is pruned once it cannot lower any
    coordinate's minimum, so a text needs about ``weight + num_hashes * log(num_hashes)`` darts.
    """
    signatures = np.full((len(weights), num_hashes), np.inf)
    rows = lengths_to_row_indices(weights)
    last_times = np.zeros(len(cells))
    batch_size = 1
    while len(cells):
        darts = mix64(
            cells
            + np.arange(batch_size, 2 * batch_size, dtype=np.uint64)[:, None]
            * GOLDEN_GAMMA
        )
        intervals = -np.log(((darts >> 16).view(np.int64) + 0.5) / 2**48)
        times = last_times + np.cumsum(intervals, axis=0)
        coordinates = (darts & 0xFFFF).view(np.int64) * num_hashes >> 16
        np.minimum.at(
            signatures.ravel(), (rows * num_hashes + coordinates).ravel(), times.ravel()
        )
        active = np.flatnonzero(times[-1] < signatures.max(axis=1)[rows])
        cells = cells[active]
        rows = rows[active]
        last_times = times[-1, active]
        batch_size = 2 * batch_size
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band to one key. An arrival time identifies both a dart and its coordinate."""
    dart_hashes = mix64(signatures.view(np.uint64)).reshape(
        len(signatures), num_bands, -1
    )
    return dart_hashes.sum(axis=2).view(np.int64)


class WeightedJaccard:
    """Exact weighted Jaccard similarities within a batch of texts."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        cells, self._weights = hash_shingle_cells(texts, shingle_words)
        _, cell_ids, doc_frequencies = np.unique(
            cells, return_inverse=True, return_counts=True
        )
        is_shared = doc_frequencies[cell_ids] > 1
        self._cells, self._owners = (
            cell_ids[is_shared],
            lengths_to_row_indices(self._weights)[is_shared],
        )
        self._offsets = np.searchsorted(self._owners, np.arange(len(texts) + 1))
        self._distinct_cells = len(doc_frequencies)

    def to(self, text_index: int) -> np.ndarray:
        """Return the similarity of every text to the text at ``text_index``."""
        in_text = np.zeros(self._distinct_cells, bool)
        in_text[
            self._cells[self._offsets[text_index] : self._offsets[text_index + 1]]
        ] = True
        intersection = np.bincount(
            self._owners[in_text[self._cells]], minlength=len(self._weights)
        )
        return intersection / (self._weights + self._weights[text_index] - intersection)
