"""Mitigate data skew by detecting hot keys and processing them separately."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS_CONF = "spark.daybook.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
MAX_LISTED_KEYS = 10_000

_SAMPLES_PER_HOT_KEY = 100

_log = logging.getLogger(__name__)


def route_hot_keys(
    rows: DataFrame, key: str, transform: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    """Apply ``transform(rows, is_hot)`` to hot and non-hot keys separately and union the results.

    Non-hot rows are repartitioned by key, so their windows and aggregations share one shuffle.
    Hot keys, those with more rows than ``spark.daybook.hotKeyRows``, are not repartitioned, and
    ``transform`` must distribute them across tasks. Both paths must give the same result, because
    routing is based on an estimate and only affects performance. If there are more than
    ``MAX_LISTED_KEYS`` hot keys, all keys are treated as hot.
    """
    key_hash = F.xxhash64(key)
    hot_hashes = _find_hot_key_hashes(rows, key_hash)
    if not hot_hashes:
        return transform(rows.repartition(key), False)
    _log.info("spreading %d hot values of %s over tasks", len(hot_hashes), key)
    if len(hot_hashes) > MAX_LISTED_KEYS:
        return transform(rows, True)
    is_hot = key_hash.isin(hot_hashes)
    non_hot_result = transform(rows.filter(~is_hot).repartition(key), False)
    return non_hot_result.unionByName(transform(rows.filter(is_hot), True))


def has_hot_key(rows: DataFrame, *keys: str) -> Column:
    """Return a predicate for rows with a hot key, using the same estimate as ``route_hot_keys``."""
    key_hash = F.xxhash64(*keys)
    hot_hashes = _find_hot_key_hashes(rows, key_hash)
    return (
        key_hash.isin(hot_hashes)
        if 0 < len(hot_hashes) <= MAX_LISTED_KEYS
        else F.lit(bool(hot_hashes))
    )


def _find_hot_key_hashes(rows: DataFrame, key_hash: Column) -> list[int]:
    """Estimate hot keys from a sample and return up to ``MAX_LISTED_KEYS + 1`` of their hashes."""
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / max(threshold, 1))
    sampled = rows.select(key_hash.alias("key_hash")).sample(fraction, seed=0)
    counts = sampled.groupBy("key_hash").count()
    hot_key_counts = counts.filter(F.col("count") > threshold * fraction).take(
        MAX_LISTED_KEYS + 1
    )
    return [row.key_hash for row in hot_key_counts]
