"""CSV folders given as delivery tables, and the header-aligned scan over them.

A folder of CSV files is described by three tables:

* ``source_files``: one row per delivered file (``file_id``, ``dataset``, ``file_name``,
  ``encoding``, ``header_raw`` - the first line as bytes - and ``delivered_at``);
* ``accident_rows`` / ``survey_rows``: one row per data line, keyed by ``file_id``, with each
  cell filed under the target column it holds and any surplus fields in ``overflow``.

A later delivery of the same file name replaces the earlier one in the folder, so the
*current* file of a name is its latest delivery (ties: larger ``file_id``). A file is
*readable* when none of its lines has surplus fields; a reader rejects a file with an
over-long line whole. Cells are bound by header name: a target column that no field of the
file's header normalises to is null in that file's rows, whatever the line holds.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.functions.headers import header_fields
from tabulo.operators.cleaning import tasks_for
from tabulo.operators.joins import broadcast_if_bounded
from tabulo.session import prepare_session
from tabulo.sources.schemas import ACCIDENTS, DATASETS, LINEAGE, SURVEYS, target_columns

ROW_TABLES = {ACCIDENTS: "accident_rows", SURVEYS: "survey_rows"}


def _flag(column: str) -> str:
    return f"_has_{column}"


@dataclass
class Deliveries:
    """The delivery tables of the accident and survey folders.

    ``stats`` may carry precomputed per-file (``file_id``, ``lines``, ``overflow_lines``);
    with ``latest_only=False`` every given delivery counts as current (used to read a
    chosen set of files, such as those a streaming batch added); ``keep_file_id`` keeps
    each line's ``file_id`` in the scans.
    """

    source_files: DataFrame
    accident_rows: DataFrame
    survey_rows: DataFrame
    stats: DataFrame | None = None
    latest_only: bool = True
    keep_file_id: bool = False
    _bound: int | None = field(default=None, repr=False)
    _lines: int | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        prepare_session(self.source_files.sparkSession)

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> "Deliveries":
        """Read ``source_files``, ``accident_rows`` and ``survey_rows`` from `data_dir`."""

        def read(name: str) -> DataFrame:
            return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")

        return cls(
            read("source_files"),
            read(ROW_TABLES[ACCIDENTS]),
            read(ROW_TABLES[SURVEYS]),
        )

    def rows(self, dataset: str) -> DataFrame:
        return self.accident_rows if dataset == ACCIDENTS else self.survey_rows

    @property
    def file_bound(self) -> int:
        """Number of delivered files: an upper bound on every per-file table built here.

        Counting a Parquet metadata table reads footers only.
        """
        if self._bound is None:
            self._bound = self.source_files.count()
        return self._bound

    @property
    def tasks(self) -> int | None:
        """Over how many tasks to deal the lines of both folders, see ``tasks_for``.

        One number for both, so that they can be joined where they are. Counting reads footers only."""
        if self._lines is None:
            self._lines = sum(self.rows(ds).count() for ds in DATASETS)
        return tasks_for(self.source_files.sparkSession, self._lines)

    def small(self, df: DataFrame) -> DataFrame:
        """Broadcast a per-file table when the file count allows it."""
        return broadcast_if_bounded(df, self.file_bound)

    # ------------------------------------------------------------------ files

    def deliveries(self) -> DataFrame:
        """All deliveries with the delivered file's header split into named fields."""
        return self.source_files.withColumn("fields", header_fields("header_raw"))

    def current(self, dataset: str | None = None) -> DataFrame:
        """The delivery in force for each (dataset, file_name), with its header fields.

        Adds ``columns``: the normalised names of the header's kept fields, in order.
        """
        files = self.source_files
        if dataset is not None:
            files = files.filter(F.col("dataset") == dataset)
        cur = files
        if self.latest_only:
            latest = files.groupBy("dataset", "file_name").agg(
                F.max_by(F.col("file_id"), F.struct("delivered_at", "file_id")).alias("file_id")
            )
            cur = files.join(latest.select("file_id"), "file_id", "left_semi")
        cur = cur.withColumn("fields", header_fields("header_raw"))
        return cur.withColumn(
            "columns",
            F.transform(F.filter("fields", lambda f: ~f["unnamed"]), lambda f: f["column_name"]),
        )

    def line_stats(self, dataset: str | None = None) -> DataFrame:
        """Per delivery: ``lines`` (data lines) and ``overflow_lines`` (lines too long).

        A partial aggregation before the shuffle keeps this at one row per file and task.
        """
        if self.stats is not None:
            return self.stats.select("file_id", "lines", "overflow_lines")
        parts = []
        for ds in (DATASETS if dataset is None else (dataset,)):
            parts.append(
                self.rows(ds)
                .groupBy("file_id")
                .agg(F.count(F.lit(1)).alias("lines"), F.count("overflow").alias("overflow_lines"))
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def catalog(self, dataset: str | None = None) -> DataFrame:
        """Current deliveries with line counts and ``kept`` (readable) flag."""
        cur = self.current(dataset)
        stats = self.line_stats(dataset)
        cat = cur.join(self.small(stats), "file_id", "left")
        return (
            cat.withColumn("lines", F.coalesce("lines", F.lit(0)).cast("bigint"))
            .withColumn("overflow_lines", F.coalesce("overflow_lines", F.lit(0)).cast("bigint"))
            .withColumn("kept", F.col("overflow_lines") == 0)
        )

    # ------------------------------------------------------------------ rows

    def scan(self, dataset: str) -> DataFrame:
        """Every data line of the current, readable files of `dataset`, bound by header name.

        Columns: ``arquivo_origem`` (the file name), then the target columns as stored text.
        Lines of replaced or rejected deliveries never appear.
        """
        targets = target_columns(dataset)
        files = self.catalog(dataset).filter("kept").select(
            "file_id",
            F.col("file_name").alias(LINEAGE),
            *[F.array_contains("columns", c).alias(_flag(c)) for c in targets],
        )
        rows = self.rows(dataset).join(self.small(files), "file_id")
        ids = ["file_id"] if self.keep_file_id else []
        return rows.select(*ids, LINEAGE, *[_bound_cell(c) for c in targets])


def _bound_cell(column: str) -> Column:
    return F.when(F.col(_flag(column)), F.col(column)).alias(column)
