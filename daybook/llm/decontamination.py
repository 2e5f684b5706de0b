"""Detect benchmark contamination in documents with a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles. A passage that contains c of a window's
n shingles must contain one of the n - c + 1 rarest, which form the window's prefix. Frequencies are
counted over the whole corpus so that common phrases do not generate candidates. Only prefixes are
joined with document shingles, and candidates that pass the length and position filters are
verified byte for byte.

The join is map-side: items are sent to tasks in bounded blocks, and only matches are shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import total
from daybook.llm.arrays import (
    SortedHashIndex,
    to_list_array,
    batch_slices,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from daybook.llm.frames import (
    ROW_BYTES,
    join_with_size_hint,
    make_text_udf,
    text_id,
    text_or_empty,
    iter_text_slices,
)
from daybook.llm.words import SPLIT_ON_PUNCTUATION, WordBatch, ngram_hashes
from daybook.operators.joins import lookup_join
from daybook.sources.scratch import materialize

_CANDIDATE_BATCH_SIZE = 100_000
_SPANS_SCHEMA = "array<struct<start:bigint,end:bigint>>"


@dataclass(frozen=True)
class MatchSettings:
    """Settings for matching document passages to benchmark items.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Text is split on non-alphanumeric ASCII characters, and A-Z is lower-cased. A passage of the
    same length matches if at least a ``containment`` fraction of the window's shingles appear at
    the same positions; 1 requires an exact match. Items are joined in blocks of about
    ``block_bytes`` to limit the data sent to tasks. Each block takes two passes over the corpus.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0
    block_bytes: int = 4 << 20

    def __post_init__(self):
        if not (
            0 < self.containment <= 1 and 1 <= self.shingle_words <= self.window_words
        ):
            raise ValueError(
                "containment must lie in (0, 1], and a shingle must fit a window"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``spans`` and ``item_ids`` for each row of ``docs``.

    ``spans`` holds the merged, zero-based, end-exclusive ranges of matching words. ``item_ids``
    holds the sorted, distinct ids of matching ``benchmark`` items. Null and empty texts in either
    input have no words. Items with a null id contribute spans but are not listed. Null or duplicate
    document ids do not affect matching, texts may have any length, and other columns are not read.
    """
    search_col, extra_matches = _search_benchmark_blocks(docs, benchmark, settings)
    df = docs.select("doc_id", text_id(), search_col.alias("found")).select(
        "*", "found.*"
    )
    if extra_matches is not None:
        matches_by_text = extra_matches.groupBy("text_id").agg(
            F.collect_list("found").alias("others")
        )
        matches = F.concat(F.array("found"), F.coalesce("others", F.array()))
        df = lookup_join(df, matches_by_text, "text_id", "left").withColumns(
            {
                "spans": _merge_spans(F.flatten(matches.spans)),
                "item_ids": F.flatten(matches.item_ids),
            }
        )
    item_ids = F.sort_array(F.array_distinct(F.array_compact("item_ids")))
    return df.select("doc_id", "n_words", "spans", item_ids.alias("item_ids"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the rows of ``docs`` with no ``find_contamination`` match, keeping all columns."""
    search_col, extra_matches = _search_benchmark_blocks(docs, benchmark, settings)
    filtered_docs = docs.filter(F.size(search_col.spans) == 0)
    if extra_matches is None:
        return filtered_docs
    df = filtered_docs.select(text_id(), F.struct("*").alias("row"))
    matched_ids = extra_matches.select("text_id")
    return join_with_size_hint(
        df, matched_ids, matched_ids.count(), "text_id", "left_anti"
    ).select("row.*")


def _search_benchmark_blocks(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> tuple[Column, DataFrame | None]:
    """Return the first block's search column and any later blocks' matches, keyed by ``text_id``."""
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    result_type = f"n_words bigint, spans {_SPANS_SCHEMA}, item_ids array<{id_type}>"

    def build_search_column(items: pa.Table) -> Column:
        index = _WindowIndex(items, settings)
        index.choose_prefixes(_corpus_frequencies(docs, index))
        # Mark the UDF as nondeterministic so filter pushdown does not evaluate it twice.
        return make_text_udf(index.search, result_type).asNondeterministic()(
            text_or_empty()
        )

    def materialize_matches(search_col: Column) -> DataFrame:
        matches = docs.select(text_id(), search_col.alias("found")).filter(
            F.size("found.spans") > 0
        )
        return materialize(matches.dropDuplicates(["text_id"]))

    search_cols = map(
        build_search_column, _iter_item_blocks(benchmark, settings.block_bytes)
    )
    first_col = next(search_cols)
    extra_matches = list(map(materialize_matches, search_cols))
    return first_col, reduce(DataFrame.union, extra_matches) if extra_matches else None


def _iter_item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """The distinct items, in one block at least and in as many as their measured size takes."""
    items = benchmark.select("item_id", text_or_empty().alias("text"))
    total_bytes = items.agg(total(F.octet_length("text") + ROW_BYTES)).first()[0]
    num_blocks = max(1, math.ceil(total_bytes / block_bytes))
    for block in range(num_blocks):
        in_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        yield items.filter(in_block).distinct().toArrow()


def _corpus_frequencies(docs: DataFrame, index: "_WindowIndex") -> np.ndarray:
    """Count the occurrences of each indexed shingle across all documents."""

    def count_shingles(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(index.shingles.keys), np.int64)
        for batch in partition:
            for texts in iter_text_slices(batch["text"]):
                _, shingle_ids = index.probe(
                    WordBatch(texts, SPLIT_ON_PUNCTUATION), index.shingles
                )
                np.add.at(counts, shingle_ids, 1)
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"shingle": seen_ids, "count": counts[seen_ids]})

    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(count_shingles, "shingle bigint, count bigint")
    total_counts = (
        partial_counts.groupBy("shingle").agg(F.sum("count").alias("count")).toArrow()
    )
    frequencies = np.zeros(len(index.shingles.keys), np.int64)
    frequencies[total_counts["shingle"].to_numpy()] = total_counts["count"].to_numpy()
    return frequencies


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that are adjacent or overlapping."""

    def merge_bounds(bounds: Column) -> Column:
        starts, ends = bounds.starts, bounds.ends
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.arrays_zip(merged_starts, merged_ends).cast(_SPANS_SCHEMA)

    bounds = F.struct(
        *[F.sort_array(spans[side]).alias(f"{side}s") for side in ("start", "end")]
    )
    # Pass the bounds as a lambda argument so they are sorted once rather than once per span.
    return F.transform(F.array(bounds), merge_bounds)[0]


class _WindowIndex:
    """An inverted index from prefix shingles to the distinct windows in a block of items."""

    def __init__(self, items: pa.Table, settings: MatchSettings):
        words = WordBatch(items["text"], SPLIT_ON_PUNCTUATION)
        ngrams = np.stack(
            ngram_hashes(words.hashes, words.offsets, settings.window_words)
        )
        self._spellings = words.spellings(np.arange(len(words.hashes)))

        lengths = np.minimum(words.counts, settings.window_words)
        windows_per_item = np.where(lengths > 0, words.counts - lengths + 1, 0)
        item_indices = lengths_to_row_indices(windows_per_item)
        starts = concat_ranges(words.offsets[:-1], windows_per_item)
        lengths = lengths[item_indices]
        _, first_indices, window_ids = np.unique(
            ngrams[lengths - 1, starts + lengths - 1],
            return_index=True,
            return_inverse=True,
        )
        self._starts = starts[first_indices]
        self._lengths = lengths[first_indices]
        item_ids = (
            items["item_id"].combine_chunks().take(item_indices[np.argsort(window_ids)])
        )
        self._item_ids = to_list_array(
            item_ids, lengths_to_offsets(np.bincount(window_ids))
        )

        self._widths = np.minimum(self._lengths, settings.shingle_words)
        self._widths_in_use = np.unique(np.append(self._widths, settings.shingle_words))
        self._sizes = self._lengths - self._widths + 1
        self._needed = np.ceil(np.round(settings.containment * self._sizes, 9)).astype(
            np.int64
        )
        last_words = concat_ranges(self._starts + self._widths - 1, self._sizes)
        hashes = ngrams[np.repeat(self._widths - 1, self._sizes), last_words]
        keys, shingle_ids = np.unique(hashes, return_inverse=True)
        self.shingles = SortedHashIndex(keys)
        self._shingle_numbers = shingle_ids.astype(np.int32)

    def choose_prefixes(self, frequencies: np.ndarray) -> None:
        """Index each window by enough of its rarest shingles that any match must contain one."""
        windows = lengths_to_row_indices(self._sizes)
        last_words = concat_ranges(self._widths - 1, self._sizes)
        by_frequency = np.lexsort((frequencies[self._shingle_numbers], windows))
        selected = by_frequency[
            concat_ranges(
                lengths_to_offsets(self._sizes)[:-1], self._sizes - self._needed + 1
            )
        ]
        selected = selected[np.argsort(self._shingle_numbers[selected])]
        shingle_ids, self._posting_counts = np.unique(
            self._shingle_numbers[selected], return_counts=True
        )
        self._prefixes = SortedHashIndex(self.shingles.keys[shingle_ids])
        self._posting_starts = lengths_to_offsets(self._posting_counts)
        self._posted_windows, self._posted_places = (
            windows[selected],
            last_words[selected],
        )

    def probe(
        self, words: WordBatch, keys: SortedHashIndex
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last-word position and key index of each shingle found in ``keys``."""
        ngrams = ngram_hashes(words.hashes, words.offsets, self._widths_in_use[-1])
        positions, key_indices = zip(
            *(keys.find(ngrams[width - 1]) for width in self._widths_in_use)
        )
        return np.concatenate(positions), np.concatenate(key_indices)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the word count, merged spans and matching item ids for each text."""
        words = WordBatch(texts, SPLIT_ON_PUNCTUATION)
        positions, prefixes = self.probe(words, self._prefixes)
        matches = [np.empty((3, 0), np.int64)]
        for batch in batch_slices(
            self._posting_counts[prefixes], _CANDIDATE_BATCH_SIZE
        ):
            candidates = self._candidates(words, positions[batch], prefixes[batch])
            matches.append(candidates[:, self._are_contained(words, *candidates[1:])])
        rows, starts, windows = np.concatenate(matches, axis=1)

        spans = _word_spans(words, rows, starts, starts + self._lengths[windows])
        rows, windows = np.unique(np.stack([rows, windows]), axis=1)
        item_ids = self._item_ids.take(windows)
        offsets = item_ids.offsets.to_numpy()[
            np.searchsorted(rows, np.arange(len(texts) + 1))
        ]
        columns = [words.counts, spans, to_list_array(item_ids.flatten(), offsets)]
        return pa.StructArray.from_arrays(columns, ["n_words", "spans", "item_ids"])

    def _candidates(
        self, words: WordBatch, positions: np.ndarray, prefixes: np.ndarray
    ) -> np.ndarray:
        """Return the row, start position and window of each prefix match that fits in its text."""
        counts = self._posting_counts[prefixes]
        postings = concat_ranges(self._posting_starts[prefixes], counts)
        rows = np.repeat(np.searchsorted(words.offsets, positions, "right") - 1, counts)
        starts = np.repeat(positions, counts) - self._posted_places[postings]
        windows = self._posted_windows[postings]
        max_starts = words.counts[rows] - self._lengths[windows]
        relative_starts = starts - words.offsets[rows]
        in_bounds = (
            (max_starts >= 0) & (relative_starts >= 0) & (relative_starts <= max_starts)
        )
        return np.stack([rows, starts, windows])[:, in_bounds]

    def _are_contained(
        self, words: WordBatch, starts: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        """Check the containment threshold per candidate, comparing aligned shingles byte for byte."""
        lengths = self._lengths[windows]
        sizes = self._sizes[windows]
        expected = self._spellings.take(concat_ranges(self._starts[windows], lengths))
        is_mismatch = pc.not_equal(
            words.spellings(concat_ranges(starts, lengths)), expected
        )
        cum_mismatches = lengths_to_offsets(is_mismatch.to_numpy(zero_copy_only=False))
        shingle_starts = concat_ranges(lengths_to_offsets(lengths)[:-1], sizes)
        shingle_ends = shingle_starts + np.repeat(self._widths[windows], sizes)
        matches = lengths_to_row_indices(sizes)[
            cum_mismatches[shingle_starts] == cum_mismatches[shingle_ends]
        ]
        return np.bincount(matches, minlength=len(windows)) >= self._needed[windows]


def _word_spans(
    words: WordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the merged word ranges covered by the matches in each text."""
    # Pad each text by one position so ranges in adjacent texts are not merged.
    text_starts = words.offsets + np.arange(len(words.offsets))
    coverage_deltas = np.bincount(starts + rows, minlength=text_starts[-1])
    coverage_deltas -= np.bincount(ends + rows, minlength=text_starts[-1])
    edges = np.flatnonzero(np.diff(np.cumsum(coverage_deltas) > 0, prepend=False))
    offsets = np.searchsorted(edges[::2], text_starts)
    base_offsets = np.repeat(text_starts[:-1], np.diff(offsets))
    bounds = [edges[::2] - base_offsets, edges[1::2] - base_offsets]
    return to_list_array(pa.StructArray.from_arrays(bounds, ["start", "end"]), offsets)
