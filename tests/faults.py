"""Test helpers for fault injection and collecting Spark task metrics."""

import json
import shutil
from collections import Counter
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from daybook.sources.partitions import PartitionedFolder


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def crash_in_swap(number: int = 0, below: str = ""):
    """Inject and expect a crash in partition swap ``number`` (0-based) of tables under ``below``.

    This simulates the worst case: the old partitions are deleted and the new ones not yet committed.
    """
    original_save_over = PartitionedFolder._save_over
    swap_counter = count()

    def save_or_crash(folder, df, partitions, *args, **kwargs):
        if not folder.path.startswith(below) or next(swap_counter) != number:
            return original_save_over(folder, df, partitions, *args, **kwargs)
        for partition in partitions:
            shutil.rmtree(folder.folder(partition), ignore_errors=True)
        raise SimulatedCrash("died during a swap")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="died during"
    ):
        patch.setattr(PartitionedFolder, "_save_over", save_or_crash)
        yield


@contextmanager
def measured(spark, folder: Path):
    """Yield a counter that is filled with task metrics from Spark's event log when the block exits.

    ``shuffled`` and ``written`` are total row counts. ``collected`` and ``shuffled_bytes`` are the
    total bytes of task results and shuffle files. ``most_written`` is the most rows written by any
    task, and ``most_memory`` is the highest peak execution memory of any task, in bytes.
    """
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = Counter()
    folder.mkdir()
    conf = context.conf().clone().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if task_metrics := event.get("Task Metrics"):
            metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics["shuffled_bytes"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            metrics["written"] += task_metrics["Output Metrics"]["Records Written"]
            metrics["collected"] += task_metrics["Result Size"]
            metrics |= Counter(
                most_written=task_metrics["Output Metrics"]["Records Written"]
            )
            metrics |= Counter(most_memory=task_metrics["Peak Execution Memory"])
