"""Annotate every token in a corpus with the counts of its n-grams in the training split.

The model is never collected or broadcast, and no n-grams are pruned. Texts are packed into blocks
of bounded size. Each block sends its distinct n-gram keys and partial counts to the shards that own
them, and each shard sums the counts and returns the totals. A frequent n-gram therefore costs one
entry per block, and the number of shards scales with the corpus.

Words are identified by 64-bit hashes. Hashes of longer n-grams are truncated to just enough bits to
keep collisions below one in 250,000 lookups, regardless of corpus size.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import total
from daybook.llm import arrays
from daybook.llm.frames import limit_arrow_batches
from daybook.llm.words import WordBatch, ngram_hashes
from daybook.sources.scratch import materialize

# Text roles: SCORED is scored but not counted; RETAINED is counted; DELETED is counted, but held
# out while weights are fitted.
SCORED, RETAINED, DELETED = range(3)

_END_OF_TEXT = np.uint64(1)
_SPARE_KEY_BITS = 18
# Per-text overhead added to the byte length when sizing blocks.
_TEXT_BYTES = 16
_SHARD_KEY_SCHEMA = "block bigint, role bigint, n bigint, shard bigint, tokens bigint"


@dataclass(frozen=True)
class _NgramKeyEncoder:
    order: int
    long_key_bits: int
    shards: int

    def key_bits(self, n: int) -> int:
        return 64 if n == 1 else self.long_key_bits

    def shard_width(self, n: int) -> int:
        return 2 ** self.key_bits(n) // self.shards + 1

    def keys(
        self, block: pa.Table | pa.RecordBatch
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the keys of the n-grams ending at each token, per n, and each text's token offset."""
        offsets = arrays.decode_varints(block["offsets"])[0].view(np.int64)
        data = pa.decompress(block["texts"][0].as_buffer(), offsets[-1], "zstd")
        words = WordBatch(
            arrays.to_binary_array(np.frombuffer(data, np.uint8), offsets)
        )
        tokens = np.insert(words.hashes, words.offsets[1:], _END_OF_TEXT)
        offsets = arrays.lengths_to_offsets(words.counts + 1)
        ngrams = enumerate(ngram_hashes(tokens, offsets, self.order), start=1)
        return [hashes >> 64 - self.key_bits(n) for n, hashes in ngrams], offsets


@dataclass(frozen=True)
class CountedBlock:
    """A block of texts. ``counts[n - 1]`` holds the count of the n-gram ending at each token."""

    doc_ids: pa.Array
    role: int
    offsets: np.ndarray
    counts: list[np.ndarray]


class CountedCorpus:
    """A corpus (``doc_id``, ``role``, ``text``) with its n-gram counts up to ``order``.

    ``texts`` and ``tokens`` hold the text and token counts per role, and ``vocabulary`` is the
    number of distinct training tokens. A text's tokens are its words plus an end-of-text marker.
    """

    def __init__(self, texts: DataFrame, order: int, block_bytes: int):
        limit_arrow_batches(texts.sparkSession)
        self._blocks = materialize(_pack_blocks(texts, block_bytes))
        role_sizes = (
            self._blocks.groupBy("role")
            .agg(F.sum("n_texts"), F.sum("n_bytes"))
            .collect()
        )
        corpus_bytes = sum(n_bytes for _, _, n_bytes in role_sizes)
        key_bits = min(64, corpus_bytes.bit_length() + _SPARE_KEY_BITS)
        self._keying = _NgramKeyEncoder(
            order, key_bits, max(2, math.ceil(corpus_bytes / block_bytes))
        )
        self._answers = materialize(
            _answers(_build_count_requests(self._blocks, self._keying)),
            free_shuffles=True,
        )

        unigrams = self._answers.filter(F.col("n") == 1)
        totals = (
            unigrams.groupBy("role").agg(total("tokens"), total("new_keys")).collect()
        )
        zero_counts = dict.fromkeys((SCORED, RETAINED, DELETED), 0)
        self.texts = zero_counts | {role: n_texts for role, n_texts, _ in role_sizes}
        self.tokens = zero_counts | {role: tokens for role, tokens, _ in totals}
        self.vocabulary = sum(new_keys for _, _, new_keys in totals)

    def map_all(
        self, func: Callable[[CountedBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to every block, using counts from ``RETAINED`` and ``DELETED`` texts."""
        return self._map(self._blocks, self._answers, "counted", func, schema)

    def map_deleted(
        self, func: Callable[[CountedBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the held-out (``DELETED``) blocks, using only ``RETAINED`` counts."""
        is_held_out = F.col("role") == DELETED
        blocks = self._blocks.filter(is_held_out)
        responses = self._answers.filter(is_held_out)
        return self._map(blocks, responses, "retained", func, schema)

    def _map(
        self,
        blocks: DataFrame,
        responses: DataFrame,
        count_column: str,
        func: Callable,
        schema: str,
    ) -> DataFrame:
        encoder = self._keying

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            keys, offsets = encoder.keys(block)
            # Sort the responses to align them with the block's sorted distinct keys.
            responses = responses.sort_by([("n", "ascending"), ("shard", "ascending")])
            remaining = arrays.decode_varints(responses[count_column])[0]
            counts_per_token = []
            while keys:
                distinct_keys, key_indices = np.unique(keys.pop(0), return_inverse=True)
                counts_per_token.append(remaining[key_indices].view(np.int64))
                remaining = remaining[len(distinct_keys) :]
            doc_ids = block["doc_ids"][0].values
            role = block["role"][0].as_py()
            return func(CountedBlock(doc_ids, role, offsets, counts_per_token))

        responses = responses.select("block", "n", "shard", count_column).groupBy(
            "block"
        )
        return (
            blocks.groupBy("block")
            .cogroup(responses)
            .applyInArrow(process_block, schema)
        )


def _pack_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Pack texts of the same role into blocks of about ``block_bytes``, one compressed row each."""

    def encode_block(role: int, rows: pa.Table) -> pa.RecordBatch:
        data, offsets = arrays.flatten_bytes(rows["text"])
        columns = {
            "role": [role],
            "n_texts": [len(rows)],
            "n_bytes": [len(data) + _TEXT_BYTES * len(rows)],
            "doc_ids": arrays.to_list_array(
                rows["doc_id"].combine_chunks(), [0, len(rows)]
            ),
            "offsets": arrays.encode_varints(offsets, [0, len(offsets)]),
            "texts": [pa.Codec("zstd", 3).compress(data, asbytes=True)],
        }
        return pa.record_batch(columns)

    def pack_partition(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = {}
        for batch in partition:
            roles = batch["role"].to_numpy()
            for role in np.unique(roles).tolist():
                rows = pa.Table.from_batches(
                    [*buffers.get(role, []), batch.filter(roles == role)]
                )
                *full_slices, remainder = arrays.batch_slices(
                    rows["n_bytes"].to_numpy(), block_bytes
                )
                yield from (
                    encode_block(role, rows[block_slice]) for block_slice in full_slices
                )
                buffers[role] = rows[remainder].to_batches()
        yield from (
            encode_block(role, pa.Table.from_batches(remainder))
            for role, remainder in buffers.items()
        )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = (
        f"role bigint, n_texts bigint, n_bytes bigint, doc_ids array<{id_type}>, "
        "offsets binary, texts binary"
    )
    sized_df = texts.withColumn("n_bytes", F.octet_length("text") + _TEXT_BYTES)
    return sized_df.mapInArrow(pack_partition, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _build_count_requests(blocks: DataFrame, encoder: _NgramKeyEncoder) -> DataFrame:
    """Return the delta-encoded sorted distinct keys and their counts per block, n and shard."""

    def build_requests(
        block: pa.RecordBatch, n: int, keys: np.ndarray
    ) -> pa.RecordBatch:
        keys, counts = np.unique(keys, return_counts=True)
        shards = keys // encoder.shard_width(n)
        starts, lengths = arrays.runs(shards)
        deltas = np.diff(keys, prepend=keys[:1])
        offsets = arrays.lengths_to_offsets(lengths)
        deltas[starts] = keys[starts]
        columns = {
            "block": pa.repeat(block["block"][0], len(starts)),
            "role": pa.repeat(block["role"][0], len(starts)),
            "n": np.full(len(starts), n),
            "shard": shards[starts].view(np.int64),
            "tokens": np.add.reduceat(counts, starts),
            "gaps": arrays.encode_varints(deltas, offsets),
            "counts": arrays.encode_varints(counts, offsets),
        }
        return pa.record_batch(columns)

    def process_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in partition for row in range(len(batch))
        ):
            for n, keys in enumerate(encoder.keys(block)[0], start=1):
                yield build_requests(block, n, keys)

    return blocks.drop("doc_ids").mapInArrow(
        process_partition, f"{_SHARD_KEY_SCHEMA}, gaps binary, counts binary"
    )


def _answers(requests: DataFrame) -> DataFrame:
    """Return total counts for each request's keys, plus retained-only counts for held-out blocks."""

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        deltas, offsets = arrays.decode_varints(shard["gaps"])
        lengths = np.diff(offsets)
        prefix_sums = np.cumsum(deltas)
        keys = prefix_sums - np.repeat((prefix_sums - deltas)[offsets[:-1]], lengths)
        key_indices = np.unique(keys, return_inverse=True)[1]
        counts = arrays.decode_varints(shard["counts"])[0]
        row_roles = shard["role"].to_numpy().astype(np.int8)
        roles = np.repeat(row_roles, lengths)
        total_counts = np.bincount(key_indices, counts * (roles != SCORED)).astype(
            np.uint64
        )
        retained_counts = np.bincount(key_indices, counts * (roles == RETAINED)).astype(
            np.uint64
        )

        new_keys = np.zeros(len(shard), np.int64)
        new_keys[0] = np.count_nonzero(total_counts)
        held_out_offsets = arrays.lengths_to_offsets(lengths * (row_roles == DELETED))
        encoded_retained = arrays.encode_varints(
            retained_counts[key_indices[roles == DELETED]], held_out_offsets
        )
        return (
            shard.drop_columns(["gaps", "counts"])
            .append_column("new_keys", pa.array(new_keys))
            .append_column(
                "counted", arrays.encode_varints(total_counts[key_indices], offsets)
            )
            .append_column("retained", encoded_retained)
        )

    schema = f"{_SHARD_KEY_SCHEMA}, new_keys bigint, counted binary, retained binary"
    return requests.groupBy("n", "shard").applyInArrow(aggregate_shard, schema)
