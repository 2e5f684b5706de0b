"""Joins that stay balanced under key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import quoted

KEY_FILTER_WORDS = "spark.daybook.keyFilterWords"
DEFAULT_KEY_FILTER_WORDS = 1 << 22

_KEYS_PER_WORD = 8
_MIN_FILTER_WORDS = 1 << 12


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``df`` to ``lookup`` in a way that lets adaptive query execution handle skew.

    AQE splits a skewed partition only if both sides of a join come straight from a shuffle and
    nothing downstream relies on the join's partitioning. Adding the key's hash to the join keys
    guarantees both, even next to an aggregation on the same key. There is no broadcast hint: Spark
    broadcasts ``lookup`` if it is below the session's threshold and shuffles otherwise.
    """
    keys = [on] if isinstance(on, str) else list(on)
    for key in keys:
        types = {side.schema[key].dataType.simpleString() for side in (df, lookup)}
        if len(types) > 1:
            raise TypeError(
                f"{key} must have one type on both sides, not {sorted(types)}"
            )
    key_hash = F.hash(*keys)
    return (
        df.withColumn("_key_hash", key_hash)
        .join(lookup.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def matching(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join a large table to ``keys`` on all columns of ``keys``.

    Only rows that pass ``apply_bloom_filter`` reach the join, so the full table is scanned but not
    shuffled.
    """
    return lookup_join(apply_bloom_filter(df, keys), keys, keys.columns, "left_semi")


def apply_bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows with a null-safe match in ``keys``, plus a few false positives."""
    return split_by_bloom_filter(df, keys)[0]


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that pass and fail a Bloom filter on ``keys``, without shuffling it.

    Each key sets three bits in one 64-bit word. The filter is broadcast through the driver, so the
    keys are counted to size it at eight keys per word, for a false positive rate of about 4%. Its
    size is capped at ``spark.daybook.keyFilterWords`` words.
    """
    max_words = int(
        df.sparkSession.conf.get(KEY_FILTER_WORDS, str(DEFAULT_KEY_FILTER_WORDS))
    )
    num_words = min(max_words, max(_MIN_FILTER_WORDS, keys.count() // _KEYS_PER_WORD))
    key_hash = f"xxhash64({', '.join(map(quoted, keys.columns))})"
    word_idx = f"pmod(shiftright({key_hash}, 18), {num_words})"
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {n}) & 63))" for n in (0, 6, 12)
    )
    bloom = keys.groupBy(F.expr(f"{word_idx} AS _word")).agg(
        F.expr(f"bit_or({bits}) AS _bits")
    )
    has_all_bits = F.expr(f"{word_idx} = _word AND (({bits}) & ~_bits) = 0")
    bloom = F.broadcast(bloom)
    return df.join(bloom, has_all_bits, "left_semi"), df.join(
        bloom, has_all_bits, "left_anti"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null-safe key comparison. The join keys come first in the result."""

    def pack_keys(df: DataFrame) -> DataFrame:
        return df.withColumn("_keys", F.struct(*keys)).drop(*keys)

    joined = lookup_join(pack_keys(left), pack_keys(right), "_keys", how)
    return joined.select("_keys.*", *map(quoted, joined.columns[1:]))


def assign_bands(df: DataFrame, position_col: str, max_gap: int) -> DataFrame:
    """Bucket positions for ``band_join``, returning one row per distinct record and ``band``.

    Positions are integers, and all positions in a band are within ``max_gap`` of each other. Only a
    record's ``first`` and ``last`` positions in a band affect matches with other bands, so any
    number of duplicates collapses to one row per band.
    """
    band = F.call_function(
        "div",
        F.col(position_col) - F.pmod(position_col, max_gap + 1),
        F.lit(max_gap + 1),
    )
    return df.groupBy(*df.drop(position_col).columns, band.alias("band")).agg(
        F.min(position_col).alias("first"), F.max(position_col).alias("last")
    )


def band_join(left: DataFrame, right: DataFrame, key: str, max_gap: int) -> DataFrame:
    """Join records with the same key that are at most ``max_gap`` apart. May emit duplicate pairs.

    Both sides must come from ``assign_bands``. Each left row probes its own band and both adjacent
    bands, so a long-lived key is spread across tasks and distant rows are never compared.
    """
    probe_bands = F.explode(F.sequence(F.col("band") - 1, F.col("band") + 1))
    targets = right.withColumnsRenamed({"first": "other_first", "last": "other_last"})
    gap = F.greatest("first", "other_first") - F.least("last", "other_last")
    pairs = lookup_join(
        left.withColumn("band", probe_bands), targets, [key, "band"]
    ).filter(gap <= max_gap)
    return pairs.drop("band", "first", "last", "other_first", "other_last")
