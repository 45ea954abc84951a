"""Helpers shared by the operators: reading tables, text normalising and checkpoints."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.session import checkpoint_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """`text` with A-Z lower-cased and every other character kept.

    ``lower`` also changes letters outside ASCII, so it serves only texts without any.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def limit_batches(spark: SparkSession) -> None:
    """Hand texts to Python a few MB at a time. A batch is held several times over by a task, and long
    texts make one of the usual 10,000 rows very large."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def release_memory() -> None:
    """Give unused memory back to the system. Python workers keep it otherwise while they wait for tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the shared checkpoint folder, so that a lost executor
    costs no recomputation and later plans start from the stored rows."""
    folder = checkpoint_dir(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()
