"""Shared Spark helpers for corpus operators: batching, broadcast joins, sampling and folds."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.columns import ColumnOrName, as_column
from daybook.llm.arrays import batch_slices, flatten_bytes
from daybook.operators.joins import lookup_join
from daybook.session import apply_default_configs

BROADCAST_ROWS = "spark.daybook.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

ARROW_BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 20
# Per-row overhead added to each text's size, so slices of empty texts are also bounded.
ROW_BYTES = 256


def limit_arrow_batches(spark: SparkSession) -> None:
    """Set a byte limit on Arrow batches sent to Python workers, unless one is already configured."""
    apply_default_configs(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(ARROW_BATCH_BYTES)}
    )


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of about ``slice_bytes`` without splitting individual texts."""
    sizes = np.diff(flatten_bytes(texts)[1]) + ROW_BYTES
    return (texts[batch] for batch in batch_slices(sizes, slice_bytes))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[ColumnOrName], Column]:
    """Create an Arrow UDF that maps ``func`` over ``iter_text_slices`` to bound memory use."""
    limit_arrow_batches(SparkSession.active())

    def process_batch(texts: pa.Array) -> pa.Array:
        # Workers are reused, so their allocators would otherwise retain memory from earlier stages.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_text_slices(texts, slice_bytes)]
        )

    return F.arrow_udf(process_batch, result_type)


def join_with_size_hint(
    df: DataFrame,
    lookup_df: DataFrame,
    lookup_count: int,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a large ``df`` to ``lookup_df``, which has ``lookup_count`` fixed-width rows.

    If it has at most ``spark.daybook.broadcastRows`` rows, ``lookup_df`` is broadcast to avoid
    shuffling ``df``. Otherwise both sides are shuffled in a way that lets Spark split skewed keys.
    """
    if lookup_count <= int(
        df.sparkSession.conf.get(BROADCAST_ROWS, str(DEFAULT_BROADCAST_ROWS))
    ):
        return df.join(F.broadcast(lookup_df), on, how)
    return lookup_join(df, lookup_df, on, how)


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> pa.Table:
    """Sample up to ``max_rows`` distinct rows deterministically by hashing ``key_cols``.

    Only about twice that many rows pass the scan filter, regardless of the partition count.
    """
    hash_fraction = F.pmod(F.xxhash64(*key_cols), F.lit(2**53)) / 2**53
    candidates = df.filter(
        hash_fraction < (2 * max_rows + 50) / max(df.count(), 1)
    ).distinct()
    return candidates.orderBy(hash_fraction, *df.columns).limit(max_rows).toArrow()


def assign_fold(id_col: ColumnOrName, num_folds: int) -> Column:
    """Assign a stable fold: the CRC-32 of the id string modulo ``num_folds``. Null ids get fold 0."""
    id_string = F.coalesce(as_column(id_col).cast("string"), F.lit(""))
    return F.crc32(id_string.cast("binary")) % num_folds


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Cast the column to string, replacing nulls with an empty string."""
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def text_id() -> Column:
    """Return a 128-bit digest of ``text``, independent of the row id. Null is treated as empty."""
    return F.unhex(F.md5(text_or_empty())).alias("text_id")
