"""Row cleaning: null tokens, integer typing, blank rows, repeated rows and join-key parsing."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.functions.text import coordinate, dayfirst_date, null_if_token

# Delivered rows that a task compares or joins: about 100 MB in memory, which a task may hold several times.
TASK_ROWS = 200_000
# Tables for no more tasks than this are left to Spark.
FEW_TASKS = 10


def apply_null_tokens(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Turn missing-value tokens into nulls in `columns`; other columns are untouched."""
    cols = set(columns)
    return df.select(*[null_if_token(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def drop_blank_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove rows that are null in every one of `columns`; white space is not null.

    With no columns every row is blank, as a row with nothing in it is.
    """
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNotNull()
    return df.filter(cond)


def tasks_for(spark: SparkSession, rows: int) -> int | None:
    """Over how many tasks at least to deal `rows`, or None for small tables, where Spark may choose.

    Spark would take a fixed number, or join tasks by the size of their compressed rows; either way a task of
    a large table gets more than fits in its memory, and spills to disk."""
    tasks = -(-rows // TASK_ROWS)
    return max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))) if tasks > FEW_TASKS else None


def gather_equal_rows(df: DataFrame, columns: Sequence[str], tasks: int | None = None) -> DataFrame:
    """Deal rows over the tasks by some of their columns, so that equal rows meet without a further shuffle.

    Most rows of a delivery are different. Grouping them in each task before the shuffle would fill its memory
    and spill to disk without removing much. Columns that neighbouring rows share, such as the accident's
    number, keep these together, and the shuffle then compresses what they have in common.

    `tasks` is the number that ``tasks_for`` gives."""
    return df.repartition(*columns) if tasks is None else df.repartition(tasks, *columns)


def row_digest(columns: Sequence[str]) -> Column:
    """The SHA-256 of a row's values, as 32 bytes. Each value's length goes before it, so that only equal rows,
    null equal to null, have the same text to digest."""
    values = F.array(*[F.col(c).cast("string") for c in columns])
    marked = F.transform(values, lambda v: F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")))
    return F.unhex(F.sha2(F.array_join(marked, ""), 256))


def drop_duplicate_rows(
    df: DataFrame,
    columns: Iterable[str] | None = None,
    near: Sequence[str] | None = None,
    keep: Sequence[str] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """One row per distinct row over `columns` (all by default); null equals null.

    `near` names those of the columns that rows are dealt by, else all are. `keep` names those that are needed
    afterwards: if some aren't, they stay where they are and whole rows are compared by their digests.
    `tasks` is that of ``gather_equal_rows``."""
    cols = list(columns) if columns is not None else df.columns
    if keep is None or set(cols) <= set(keep):
        return gather_equal_rows(df, near or cols, tasks).dropDuplicates(cols)
    near = list(near or ["__row"])
    narrow = df.select(*[c for c in df.columns if c in keep or c in near], row_digest(cols).alias("__row"))
    return gather_equal_rows(narrow, near, tasks).dropDuplicates().select(*[c for c in df.columns if c in keep])


def join_key_values(date_column: str, lat: str = "latitude", lon: str = "longitude") -> list[Column]:
    """Latitude and longitude rounded to 5 decimals, and the parsed date (day-first or ISO)."""
    return [coordinate(lat), coordinate(lon), dayfirst_date(date_column)]


def parse_join_keys(df: DataFrame, date_column: str, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Replace the text of the join keys by their values."""
    return df.withColumns(dict(zip((lat, lon, date_column), join_key_values(date_column, lat, lon))))
