"""Approximate nearest neighbour search over balanced posting lists (Chen et al., "SPANN", 2021).

Centroids are fitted on a bounded sample. Each vector is assigned to its nearest posting list and,
if it lies near a boundary, replicated to the next nearest ones. A query searches a graph of the
centroids and probes the lists within a given ratio of its nearest centroid's distance. Queries and
postings are cogrouped in tiles of bounded size, so large or hot lists do not cause task skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.arrays import (
    to_list_array,
    list_array_to_matrix,
    batch_slices,
    lengths_to_offsets,
    runs,
)
from daybook.llm.centroids import (
    CentroidGraph,
    balanced_centroids,
    find_k_nearest,
    squared_distances,
)
from daybook.llm.frames import bounded_sample, limit_arrow_batches
from daybook.sources.scratch import materialize

_MIN_PROBES = 8
_MIN_TILE_ROWS = 512
_CALIBRATION_QUERIES = 400
_QUERY_BATCH_SIZE = 256
_MAX_VALUES_PER_BATCH = 1 << 23


@dataclass(frozen=True)
class IndexSettings:
    """Configuration for a ``PostingIndex``.

    At most ``sample_rows`` vectors are sampled. Half are clustered into lists of at most
    ``sample_rows_per_list``, and the other half is held out to calibrate the probe count. A vector
    is assigned to up to ``replicas`` lists within ``boundary_ratio`` of its nearest centroid's
    distance. A task holds up to about ``tile_rows`` postings and as many queries, or fewer if that
    improves parallelism.
    """

    sample_rows: int = 32_768
    sample_rows_per_list: int = 32
    replicas: int = 3
    boundary_ratio: float = 1.05
    tile_rows: int = 16_384


class PostingIndex:
    """An inverted index over the valid rows of ``vectors`` (``vec_id``, ``embedding``).

    Rows are excluded, both as candidates and as queries, if their id is null or their vector is
    null, is all zeros, contains a null or non-finite value, or does not have the most common
    dimension. Duplicate ids are returned once, using the nearest vector. Other columns are not read.
    """

    def __init__(self, vectors: DataFrame, settings: IndexSettings = IndexSettings()):
        limit_arrow_batches(vectors.sparkSession)
        self._settings = settings
        length_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("embedding").alias("length"))
            .count()
        )
        most_common = length_counts.orderBy(F.desc("count"), "length").first()
        self._dimensions = most_common["length"] if most_common else 1
        vectors = self._comparable(vectors)

        sampled_rows = bounded_sample(
            vectors.select("embedding"), settings.sample_rows, "embedding"
        )
        sample = list_array_to_matrix(
            sampled_rows["embedding"], self._dimensions
        ).astype(float)
        self._sample = sample if len(sample) else np.zeros((1, self._dimensions))
        centroids = balanced_centroids(self._sample[::2], settings.sample_rows_per_list)
        self._graph = CentroidGraph(centroids)

        def assign_lists(embeddings: pa.Array) -> pa.Array:
            points = list_array_to_matrix(embeddings, centroids.shape[1]).astype(float)
            list_ids, is_assigned = _assign_posting_lists(points, centroids, settings)
            return to_list_array(
                list_ids[is_assigned], lengths_to_offsets(is_assigned.sum(axis=1))
            )

        list_ids = F.arrow_udf(assign_lists, "array<bigint>")("embedding")
        assigned_df = materialize(vectors.withColumn("list", list_ids))
        self.postings = assigned_df.withColumn("list", F.explode("list"))
        self.list_sizes = _bincount(self.postings, "list", len(centroids))

    def search(
        self, queries: DataFrame, k: int = 10, recall: float = 0.97
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query (``vec_id``, ``embedding``).

        The result has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the Euclidean
        distance in double precision. The query's own id is excluded, and ties go to the smaller id.
        The number of lists probed is calibrated to achieve the target ``recall`` on the sample.
        """
        num_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        rows_per_partition = max(
            self.list_sizes.sum() // num_partitions, _MIN_TILE_ROWS
        )
        tile_rows = min(self._settings.tile_rows, rows_per_partition)
        # Pack small lists into shared buckets ("shelf"). Split large buckets into several tiles
        # by salting the postings ("shard") and the queries ("party").
        buckets = list(batch_slices(self.list_sizes, tile_rows))
        list_to_bucket = np.repeat(
            np.arange(len(buckets)), [s.stop - s.start for s in buckets]
        )
        probes = materialize(
            self._visits(
                self._comparable(queries), list_to_bucket, *self.reach(k, recall)
            )
        )
        posting_splits = [
            math.ceil(max(self.list_sizes[s].sum(), 1) / tile_rows) for s in buckets
        ]
        query_splits = [
            math.ceil(max(n, 1) / tile_rows)
            for n in _bincount(probes, "shelf", len(buckets))
        ]

        def assign_salt(splits: list[int]) -> Column:
            return F.pmod(F.hash("vec_id"), F.get(F.lit(np.int32(splits)), "shelf"))

        def explode_salts(splits: list[int]) -> Column:
            return F.explode(
                F.sequence(F.lit(0), F.get(F.lit(np.int32(splits)), "shelf") - 1)
            )

        bucket = F.get(
            F.lit(list_to_bucket.astype(np.int32)), F.col("list").cast("int")
        )
        postings = self.postings.withColumn("shelf", bucket)
        postings = postings.select(
            "*",
            assign_salt(posting_splits).alias("shard"),
            explode_salts(query_splits).alias("party"),
        )
        probes = probes.select(
            "*",
            explode_salts(posting_splits).alias("shard"),
            assign_salt(query_splits).alias("party"),
        )
        dimensions = self._dimensions
        tile_keys = ("shelf", "shard", "party")

        def scan(tile_queries: pa.Table, tile_postings: pa.Table) -> pa.Table:
            return _scan_tile(tile_queries, tile_postings, dimensions, k)

        candidates = probes.groupBy(*tile_keys).cogroup(postings.groupBy(*tile_keys))
        candidates = candidates.applyInArrow(
            scan, "query_id bigint, vec_id bigint, score double"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        deduplicated_df = candidates.groupBy("query_id", "vec_id").agg(
            F.min("score").alias("score")
        )
        ranked_df = deduplicated_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        return ranked_df.filter(F.col("rank") <= k)

    def reach(self, k: int, recall: float) -> tuple[int, float]:
        """Return the maximum probe count and distance ratio needed for the target ``recall``.

        The ratio is relative to the distance to the query's nearest centroid. Both limits are
        calibrated against brute-force search, using neighbours held out from centroid fitting.
        """
        centroids = self._graph.centroids
        holdout = self._sample[1::2]
        if len(centroids) <= _MIN_PROBES or recall >= 1:
            return len(centroids), math.inf
        queries = self._sample[:_CALIBRATION_QUERIES]
        neighbours = find_k_nearest(queries, holdout, k + 1)[0][:, 1:]
        list_ids, is_assigned = _assign_posting_lists(
            holdout[neighbours.ravel()], centroids, self._settings
        )
        order, distances = find_k_nearest(queries, centroids, len(centroids))
        query_indices = np.repeat(np.arange(len(queries)), neighbours.shape[1])
        ranks = np.argsort(order, axis=1)[query_indices[:, None], list_ids]
        ranks = np.where(is_assigned, ranks, len(centroids)).min(axis=1)
        ratios = distances[query_indices, ranks] / np.maximum(
            distances[query_indices, 0], 1e-100
        )
        ratios[ranks < _MIN_PROBES] = 1
        # Split the allowed recall loss evenly between the two limits.
        quantile = (1 + recall) / 2
        return max(_MIN_PROBES, int(np.quantile(ranks, quantile)) + 1), np.quantile(
            ratios, quantile
        )

    def _comparable(self, vectors: DataFrame) -> DataFrame:
        return _filter_valid_vectors(vectors).filter(
            F.size("embedding") == self._dimensions
        )

    def _visits(
        self,
        queries: DataFrame,
        list_to_bucket: np.ndarray,
        max_probes: int,
        max_ratio: float,
    ) -> DataFrame:
        """Return one row per query and bucket, with the ``lists`` to probe in that bucket."""
        graph, dimensions = self._graph, self._dimensions

        def route_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            points = list_array_to_matrix(batch["embedding"], dimensions).astype(float)
            list_ids, distances = graph.search(points, max_probes)
            is_probed = distances / max_ratio <= distances[:, :1]
            is_probed[:, :_MIN_PROBES] = True
            probe_keys = np.sort(
                np.nonzero(is_probed)[0] * len(list_to_bucket) + list_ids[is_probed]
            )
            query_indices, list_ids = np.divmod(probe_keys, len(list_to_bucket))
            starts, lengths = runs(
                query_indices * len(list_to_bucket) + list_to_bucket[list_ids]
            )
            return (
                batch.take(query_indices[starts])
                .append_column(
                    "shelf", pa.array(list_to_bucket[list_ids[starts]], pa.int32())
                )
                .append_column(
                    "lists", to_list_array(list_ids, lengths_to_offsets(lengths))
                )
            )

        def route_partition(
            partition: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in partition:
                for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                    yield route_batch(batch.slice(start, _QUERY_BATCH_SIZE))

        schema = (
            f"{queries.schema.toNullable().toDDL()}, shelf int, lists array<bigint>"
        )
        return queries.mapInArrow(route_partition, schema)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    return df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _bincount(df: DataFrame, column: str, num_bins: int) -> np.ndarray:
    """Count the rows for each value of ``column`` in ``range(num_bins)``."""
    value_counts = df.groupBy(column).count().toArrow()
    counts = np.zeros(num_bins, np.int64)
    counts[value_counts[column].to_numpy()] = value_counts["count"].to_numpy()
    return counts


def _assign_posting_lists(
    points: np.ndarray, centroids: np.ndarray, settings: IndexSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest list ids and a mask of those it is assigned to."""
    list_ids, distances = find_k_nearest(points, centroids, settings.replicas)
    return list_ids, distances <= settings.boundary_ratio * distances[:, :1]


def _scan_tile(
    tile_queries: pa.Table, tile_postings: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return each query's ``k`` nearest postings from the lists it probes in this tile."""
    tile_postings = tile_postings.sort_by("list")
    query_ids = tile_queries["vec_id"].to_numpy()
    vec_ids = tile_postings["vec_id"].to_numpy()
    queries = list_array_to_matrix(tile_queries["embedding"], dimensions).astype(float)
    vectors = list_array_to_matrix(tile_postings["embedding"], dimensions).astype(float)
    probes = tile_queries["lists"].combine_chunks()
    list_ids = tile_postings["list"].to_numpy()
    probed_list_ids = probes.flatten().to_numpy()
    query_indices = probes.value_parent_indices().to_numpy()

    candidates = [(query_ids[:0], vec_ids[:0], np.empty(0))]
    # Candidates farther than a query's k-th nearest neighbour in any single list can be pruned.
    bounds = np.full(len(queries), np.inf)
    for start, size in zip(*runs(list_ids)):
        members = vectors[start : start + size]
        member_ids = vec_ids[start : start + size]
        # Extend the cutoff to allow for the query's own row and for duplicate ids.
        cutoff = k + size - len(np.unique(member_ids))
        probing_indices = query_indices[probed_list_ids == list_ids[start]]
        for batch_slice in batch_slices(
            np.full(len(probing_indices), size * dimensions), _MAX_VALUES_PER_BATCH
        ):
            batch_indices = probing_indices[batch_slice]
            approx_sq_distances = squared_distances(queries[batch_indices], members)
            if cutoff < size:
                list_bounds = np.partition(approx_sq_distances, cutoff, axis=1)[
                    :, cutoff
                ]
                bounds[batch_indices] = np.minimum(bounds[batch_indices], list_bounds)
            tolerance = 1e-12 * (
                (queries[batch_indices] ** 2).sum(axis=1) + bounds[batch_indices]
            )
            rows, columns = np.nonzero(
                approx_sq_distances <= (bounds[batch_indices] + tolerance)[:, None]
            )
            exact_distances = np.sqrt(
                ((queries[batch_indices[rows]] - members[columns]) ** 2).sum(axis=1)
            )
            candidates.append(
                _top_k_per_query(
                    query_ids[batch_indices[rows]],
                    member_ids[columns],
                    exact_distances,
                    k,
                )
            )
    top_k = _top_k_per_query(*map(np.concatenate, zip(*candidates)), k)
    return pa.table(list(top_k), ["query_id", "vec_id", "score"])


def _top_k_per_query(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``k`` nearest distinct ids for each query, excluding self-matches."""
    order = np.lexsort((scores, vec_ids, query_ids))
    order = order[query_ids[order] != vec_ids[order]]
    order = order[np.union1d(runs(query_ids[order])[0], runs(vec_ids[order])[0])]
    order = order[np.lexsort((scores[order], query_ids[order]))]
    starts, lengths = runs(query_ids[order])
    order = order[np.arange(len(order)) - np.repeat(starts, lengths) < k]
    return query_ids[order], vec_ids[order], scores[order]
