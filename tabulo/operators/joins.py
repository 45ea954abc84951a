"""Join helpers: broadcasts behind a proven size bound, left joins with many null keys, and tables of
fixed labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a metadata side (one row per delivered file) may have to be
# broadcast. A catalog row is a few hundred bytes, so this stays well under 100 MB.
MAX_BROADCAST_ROWS = 200_000


def broadcast_if_bounded(small: DataFrame, row_bound: int, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when `row_bound` (a proven upper bound on the rows of `small`) is
    within `max_rows`; otherwise leave the join to a shuffle (and adaptive execution)."""
    return F.broadcast(small) if row_bound <= max_rows else small


def left_join_values(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join on equal values of the columns `on`, which appear once; nulls match nothing.

    Left rows with a null key are dealt over all tasks, not to the one that their null key names."""
    complete = F.lit(True)
    for c in on:
        complete = complete & F.col(c).isNotNull()
    spread = F.when(complete, F.xxhash64(*on)).otherwise(F.xxhash64(*left.columns))
    left = left.withColumn("_spread", spread)
    right = right.dropna(subset=list(on)).withColumn("_spread", F.xxhash64(*on))
    return left.join(right, [*on, "_spread"], "left").drop("_spread")


def label_table(spark: SparkSession, column: str, values) -> DataFrame:
    """A one-column table of fixed labels, built from literals inside the JVM (no Python
    worker), e.g. the groups a report lists even when they are empty."""
    return spark.range(1).select(F.explode(F.array(*[F.lit(v) for v in values])).alias(column))
