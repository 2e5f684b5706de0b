"""Inject late-arriving and duplicate records to exercise downstream jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.draws import DeterministicRandom, Seed
from daybook.functions.times import DAY, add_seconds
from daybook.operators.sampling import number_duplicates, sample_exact

# Minimum and maximum number of days a late order is back-dated.
DAYS_LATE_RANGE = (1, 3)


def inject_late(orders: DataFrame, rate: float, seed: Seed) -> DataFrame:
    """Back-date each order with probability ``rate`` and add ``days_late`` (0 if on time).

    Shifts ``order_ts`` and ``updated_ts`` and leaves the ingest date unchanged.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"the late rate must lie between 0 and 1, got {rate}")
    rng = DeterministicRandom(seed, ("order_id",))
    days_late = F.when(
        rng.chance("late", rate), rng.between("days late", *DAYS_LATE_RANGE)
    )
    shift_seconds = -DAY * F.col("days_late")
    return orders.withColumn(
        "days_late", days_late.otherwise(0).cast("int")
    ).withColumns(
        {name: add_seconds(name, shift_seconds) for name in ("order_ts", "updated_ts")}
    )


def inject_duplicates(
    df: DataFrame,
    rate: float,
    seed: Seed,
    *,
    per: Sequence[str] = (),
    unique_by: Sequence[str] = (),
    at_least: int = 1,
) -> DataFrame:
    """Duplicate ``floor(n * rate)`` different rows in each ``per`` group of ``n`` rows.

    A non-empty group gets a minimum of ``at_least`` duplicates, even at rate 0, and at most ``n``.
    If the rows have a unique key, pass its columns as ``unique_by`` to avoid a shuffle.
    """
    candidates = df if unique_by else number_duplicates(df, "_copy_no")
    rng = DeterministicRandom(seed, tuple(unique_by or candidates.columns))
    duplicates = sample_exact(candidates, rate, rng, per=per, at_least=at_least)
    return df.unionByName(duplicates.drop("_copy_no"))
