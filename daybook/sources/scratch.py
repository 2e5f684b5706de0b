"""Intermediate results, stored in the cluster's shared directory to survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from daybook.session import apply_default_configs
from daybook.sources.files import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a subdirectory of the checkpoint directory that is deleted on application exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    return f"{checkpoint_dir}/{Location(spark, checkpoint_dir).make_temporary_folder('daybook-')}"


def materialize(rows: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Compute ``rows`` once, write them to a scratch table and read them back.

    This truncates the lineage and gives Spark accurate size statistics, so the result is broadcast
    only if it is actually below the session's threshold. With ``free_shuffles``, Spark deletes the
    query's shuffle files immediately instead of waiting for garbage collection.
    """
    spark = rows.sparkSession
    path = create_scratch_dir(spark)
    applied_keys = (
        apply_default_configs(spark, {_SHUFFLE_CLEANUP_KEY: "true"})
        if free_shuffles
        else []
    )
    try:
        rows.write.mode("append").parquet(path)
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
