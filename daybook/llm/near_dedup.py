"""Find classes of near-duplicate documents using LSH banding of DartMinHash signatures.

Exact duplicates are collapsed first. Texts that match in a band share a bucket, each bucket takes
its best-connected text as leader, and buckets with the same leader form a candidate group. Every
candidate pair therefore shares a group, where it is verified exactly in tiles of bounded size:

1. Each group is split into slices, and texts are compared within each slice and with the leader.
2. Two texts already connected to the leader need no comparison. Only the remaining unmatched texts
   are compared with the rest of their group, after pruning by their count of unshared shingles.

The cost is thus linear in the size of a large group of near-duplicates, or of texts that only share
a template. Candidate pairs are never enumerated, and no connectivity is lost. Tiles return spanning
forests, whose connected components are the duplicate classes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.arrays import (
    to_list_array,
    matrix_to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    runs,
)
from daybook.llm.darts import (
    WeightedJaccard,
    band_keys,
    dart_minhash_signatures,
    hash_shingle_cells,
)
from daybook.llm.frames import (
    join_with_size_hint,
    make_text_udf,
    text_id,
    text_or_empty,
)
from daybook.operators.components import connected_components
from daybook.operators.joins import lookup_join
from daybook.sources.scratch import materialize

# Fixed weight added to each text's shingle count, which limits the number of texts per tile.
_BUCKET_MEMBER_WEIGHT = 1000
# Even the shortest text needs a few thousand DartMinHash darts, so sketch in small batches.
_SLICE_BYTES = 256 << 10


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for near-duplicate detection.

    Texts match if the weighted Jaccard similarity of their shingles is at least ``threshold``.
    Words are split on whitespace, A-Z is lower-cased, and shingles are weighted by frequency. Two
    texts of similarity s share no band with probability ``(1 - s ** band_rows) ** bands``, which by
    default is 6e-5 at 0.8 and 3e-11 at 0.9. ``tile_weight``, the number of shingles per slice,
    limits task memory and has no effect on which candidates are linked.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    tile_weight: int = 1_000_000


def near_duplicate_classes(
    docs: DataFrame, nearness: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``class_size`` for each row of ``docs``.

    A class contains documents that match directly or transitively. Its id is its smallest
    ``doc_id``, and is null only if all its ids are null. Null, empty and blank texts form one
    class. Repeated rows are treated like any other duplicates. There is no limit on text length,
    and only ``doc_id`` and ``text`` are read.
    """
    return _assign_duplicate_classes(docs, nearness).select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, nearness: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one row per class from ``near_duplicate_classes``, preserving all columns.

    The row with the smallest ``doc_id`` is kept, with nulls last. Ties are broken by smallest text
    hash and then by the row's JSON representation, so exactly one of any repeated rows remains.
    """
    duplicates = _assign_duplicate_classes(docs, nearness).filter(
        F.col("class_size") > 1
    )
    keep_counts = materialize(
        duplicates.groupBy("text_id", "class_id").agg(
            F.count_if("is_kept").alias("kept_rows")
        )
    )
    rows = docs.select(text_id(), F.struct("*").alias("row"))
    matches_class_id = F.col("row.doc_id").eqNullSafe(F.col("class_id"))
    deduped = join_with_size_hint(
        rows, keep_counts, keep_counts.count(), "text_id", "left"
    ).filter(
        F.col("kept_rows").isNull() | (matches_class_id & (F.col("kept_rows") == 1))
    )
    ties = keep_counts.filter(F.col("kept_rows") > 1)
    if num_ties := ties.count():
        tied_rows = join_with_size_hint(rows, ties, num_ties, "text_id").filter(
            matches_class_id
        )
        resolved = tied_rows.groupBy("text_id").agg(
            F.min_by("row", F.to_json("row")).alias("row")
        )
        deduped = deduped.select("row").union(resolved.select("row"))
    return deduped.select("row.*")


def _assign_duplicate_classes(
    docs: DataFrame, nearness: SimilaritySettings
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_id``, duplicate class and ``is_kept`` flag."""
    sketches = materialize(_compute_sketches(docs, nearness))
    roots = connected_components(
        _links(docs, materialize(_assign_lsh_buckets(sketches, nearness)), nearness)
    )
    roots = roots.withColumnRenamed("node", "text_id")
    members = lookup_join(
        sketches.select("doc_id", "text_id"), roots, "text_id", "left"
    )
    members = materialize(members.withColumn("root", F.coalesce("root", "text_id")))
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("is_unnamed"), "doc_id", "text_id"
    )
    classes = members.groupBy("root").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("class_size")
    )
    return lookup_join(members, classes, "root").withColumns(
        {"class_id": F.col("first.doc_id"), "is_kept": sort_key == F.col("first")}
    )


def _compute_sketches(docs: DataFrame, nearness: SimilaritySettings) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        cells, weights = hash_shingle_cells(texts, nearness.shingle_words)
        signatures = dart_minhash_signatures(
            cells, weights, nearness.bands * nearness.band_rows
        )
        buckets = matrix_to_list_array(band_keys(signatures, nearness.bands))
        return pa.StructArray.from_arrays([weights, buckets], ["weight", "buckets"])

    sketch_udf = make_text_udf(
        sketch_batch, "weight bigint, buckets array<bigint>", _SLICE_BYTES
    )
    rows = docs.select("doc_id", text_id(), sketch_udf(text_or_empty()).alias("sketch"))
    return rows.select("doc_id", "text_id", "sketch.*")


def _assign_lsh_buckets(sketches: DataFrame, nearness: SimilaritySettings) -> DataFrame:
    """Return one row per text and candidate group, with the group's number of ``slices``."""
    postings = sketches.dropDuplicates(["text_id"]).select(
        "text_id", "weight", F.explode("buckets").alias("bucket")
    )
    shared_buckets = materialize(
        postings.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    postings = join_with_size_hint(
        postings, shared_buckets, shared_buckets.count(), "bucket"
    )
    # A text has at most one row per band, so the window partitions are small.
    postings = materialize(
        postings.withColumn(
            "company", F.sum("count").over(Window.partitionBy("text_id"))
        )
    )
    leaders = postings.groupBy("bucket").agg(
        F.max(F.struct("company", "text_id")).text_id.alias("leader")
    )
    members = (
        lookup_join(postings, leaders, "bucket")
        .select("leader", "text_id", "weight")
        .distinct()
    )
    groups = members.groupBy("leader").agg(
        _num_splits(nearness, F.lit(True)).alias("slices")
    )
    return lookup_join(members, groups, "leader")


def _num_splits(nearness: SimilaritySettings, condition: Column) -> Column:
    """Build an aggregate for the number of tile-sized splits of texts matching ``condition``."""
    total_weight = F.sum(F.when(condition, F.col("weight") + _BUCKET_MEMBER_WEIGHT))
    return F.least(F.ceil(total_weight / nearness.tile_weight), F.count_if(condition))


def _split_id(num_splits_col: str) -> Column:
    return F.pmod(F.xxhash64("text_id"), F.col(num_splits_col))


def _all_split_ids(num_splits_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(num_splits_col) - 1)


def _links(
    docs: DataFrame, members: DataFrame, nearness: SimilaritySettings
) -> DataFrame:
    """Return enough verified edges between texts to connect every matching candidate pair."""
    texts = docs.select(text_id(), text_or_empty().alias("text"))
    member_texts = join_with_size_hint(
        texts, members.select("text_id"), members.count(), "text_id", "left_semi"
    )
    texts = materialize(member_texts.dropDuplicates(["text_id"]))

    is_leader = F.col("text_id") == F.col("leader")
    slice_ids = F.when(is_leader, _all_split_ids("slices")).otherwise(
        F.array(_split_id("slices"))
    )
    tiles = members.select("leader", "text_id", F.explode(slice_ids).alias("tile"))
    forest = materialize(
        _link_tiles(tiles.withColumn("asks", F.lit(True)), texts, nearness)
    )
    edges = forest.select("text_id", "root")

    disconnected = forest.filter(F.col("root") != F.col("leader")).select(
        "leader", "text_id"
    )
    unmatched = materialize(
        disconnected.join(
            members.filter(F.col("slices") > 1), disconnected.columns, "left_semi"
        )
    )
    if unmatched.isEmpty():
        return edges
    unresolved = lookup_join(
        members.filter(~is_leader), unmatched.select("leader").distinct(), "leader"
    )
    candidates = materialize(
        _prune_candidates(materialize(unresolved), texts, nearness)
    )
    queries = candidates.join(unmatched, unmatched.columns, "left_semi")
    cross_slice_edges = _link_tiles(
        _visits(queries, candidates, nearness), texts, nearness
    )
    return edges.union(cross_slice_edges.select("text_id", "root"))


def _prune_candidates(
    members: DataFrame, texts: DataFrame, nearness: SimilaritySettings
) -> DataFrame:
    """Drop members that share too few shingles to match any other text.

    At threshold t, two matching texts differ in at most (1 - t) / (1 + t) of their combined weight.
    So in at least one of them, shingles found in no other text make up no more than that fraction.
    Texts within this bound are flagged ``is_typical``.
    """
    (num_shards,) = members.agg(_num_splits(nearness, F.lit(True))).first()
    num_shards = max(
        num_shards, int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    unshared = _unique_shingle_weights(
        texts.join(members, "text_id", "left_semi"), num_shards, nearness
    )
    # Subtract half a shingle so rounding error cannot exclude a text that is exactly on a bound.
    fraction = (F.coalesce("unshared", F.lit(0)) - 0.5) / F.col("weight")
    t = nearness.threshold
    candidates = members.join(unshared, "text_id", "left").filter(fraction <= 1 - t)
    is_typical = (fraction <= (1 - t) / (1 + t)).alias("is_typical")
    return candidates.select("leader", "text_id", "weight", is_typical)


def _unique_shingle_weights(
    texts: DataFrame, num_shards: int, nearness: SimilaritySettings
) -> DataFrame:
    """Return, per ``text_id``, the weight of shingles found in none of the other ``texts``.

    Each batch emits each distinct cell once, with its text id if only one text contains it.
    """

    def shard_cells(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in partition:
            cells, weights = hash_shingle_cells(batch["text"], nearness.shingle_words)
            cells, first_indices, counts = np.unique(
                cells, return_index=True, return_counts=True
            )
            text_ids = batch["text_id"].take(
                pa.array(
                    lengths_to_row_indices(weights)[first_indices], mask=counts > 1
                )
            )
            shard_ids = (cells >> 32).view(np.int64) * num_shards >> 32
            starts, lengths = runs(shard_ids)
            lists = [
                to_list_array(values, lengths_to_offsets(lengths))
                for values in (cells.view(np.int64), text_ids)
            ]
            yield pa.record_batch(
                [shard_ids[starts], *lists], ["shard", "cells", "holders"]
            )

    def count_unshared(shard: pa.Table) -> pa.Table:
        cells = pc.list_flatten(shard["cells"]).to_numpy()
        _, first_indices, counts = np.unique(
            cells, return_index=True, return_counts=True
        )
        text_ids = (
            pc.list_flatten(shard["holders"])
            .take(first_indices[counts == 1])
            .drop_null()
        )
        return pa.table(text_ids.value_counts().flatten(), ["text_id", "unshared"])

    sharded = texts.mapInArrow(
        shard_cells, "shard bigint, cells array<bigint>, holders array<binary>"
    )
    partial_counts = sharded.groupBy("shard").applyInArrow(
        count_unshared, "text_id binary, unshared bigint"
    )
    return partial_counts.groupBy("text_id").agg(F.sum("unshared").alias("unshared"))


def _visits(
    queries: DataFrame, members: DataFrame, nearness: SimilaritySettings
) -> DataFrame:
    """Build tiles for comparing ``queries`` with the members of their candidate group.

    Queries flagged ``is_typical`` are paired with all members, and the rest with typical ones only.
    """
    group_keys = ["leader", "is_typical"]
    is_query = F.col("asks")
    query_types = F.when(F.col("is_typical"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    targets = members.withColumn("is_typical", F.explode(query_types)).withColumn(
        "asks", F.lit(False)
    )
    combined = queries.withColumn("asks", F.lit(True)).unionByName(targets)
    split_counts = combined.groupBy(group_keys).agg(
        _num_splits(nearness, is_query).alias("parties"),
        _num_splits(nearness, ~is_query).alias("slices"),
    )
    target_splits = F.when(is_query, _all_split_ids("slices")).otherwise(
        F.array(_split_id("slices"))
    )
    query_splits = F.when(is_query, F.array(_split_id("parties"))).otherwise(
        _all_split_ids("parties")
    )
    return (
        lookup_join(
            combined, split_counts.filter(F.least("parties", "slices") > 0), group_keys
        )
        .withColumn("slice", F.explode(target_splits))
        .withColumn("party", F.explode(query_splits))
        .select(
            "leader",
            "text_id",
            F.struct("is_typical", "slice", "party").alias("tile"),
            is_query,
        )
    )


def _link_tiles(
    tiles: DataFrame, texts: DataFrame, nearness: SimilaritySettings
) -> DataFrame:
    """Compare each query text (``asks``) with its whole tile and assign one ``root`` per component.

    Texts connected to the leader have the leader as their root.
    """

    def find_components(tile: pa.Table) -> pa.Table:
        similarities = WeightedJaccard(tile["text"], nearness.shingle_words)
        roots = np.arange(len(tile))
        is_leader = tile["text_id"].to_numpy() == tile["leader"].to_numpy()
        needs_comparison = tile["asks"].to_numpy().copy()
        for index in np.argsort(~is_leader, kind="stable"):
            if needs_comparison[index]:
                is_match = similarities.to(index) >= nearness.threshold
                roots[np.isin(roots, roots[is_match])] = index
                if is_leader[index]:
                    needs_comparison &= ~is_match
        for leader_index in np.flatnonzero(is_leader):
            roots[roots == roots[leader_index]] = leader_index
        return tile.select(["leader", "text_id"]).append_column(
            "root", tile["text_id"].take(roots)
        )

    grouped = lookup_join(tiles, texts, "text_id").groupBy("leader", "tile")
    return grouped.applyInArrow(
        find_components, "leader binary, text_id binary, root binary"
    )
