"""Spark session settings the jobs are tuned for, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the plans rely on. Adaptive execution re-plans joins from runtime sizes,
# coalesces small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tabulo", **conf: str) -> SparkSession:
    """A SparkSession with the recommended settings; `conf` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **REQUIRED_RUNTIME_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(k, v)
    return prepare_session(builder.getOrCreate())


# Runtime settings the plans need on any session. The cleaning plans project every column
# through CASE expressions and filter on a 32-way OR; inferring constraints over such wide
# projections grows exponentially and stalls the optimizer, while the plans place their
# filters explicitly and join null-safely, so inferred constraints buy nothing.
# Delivered rows take about twenty times as much memory as in Parquet; a task that reads more than
# this would spill them to disk before they are shuffled.
REQUIRED_RUNTIME_CONF = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "32m",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the plans need to `spark` and return it."""
    for k, v in REQUIRED_RUNTIME_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode (tests, a laptop), a fresh temporary
    folder is created and set. On a cluster an unset folder is an error: a machine-local
    folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for checkpoints and job state")
    path = tempfile.mkdtemp(prefix="tabulo-checkpoint-")
    spark.conf.set("spark.checkpoint.dir", path)
    sc.setCheckpointDir(path)
    return path
