"""A folder of survey files given by position: each line is an array of cells, in the order of its file's
header. Headers drift in spelling, order and encoding, and files are delivered again with changes.

``folder_files`` has a row per delivered file and ``folder_lines`` one per data line. Of several deliveries
with one name, the latest is current. A current file with a line longer than its header can't be told
apart and is left out whole.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulo.functions.headers import header_binding, header_fields
from tabulo.functions.text import dayfirst_date, decimal_comma_number, null_if_token, strict_bigint
from tabulo.operators.joins import broadcast_if_bounded
from tabulo.session import prepare_session
from tabulo.sources.schemas import LINEAGE, SURVEY_COLUMNS

log = logging.getLogger(__name__)


def cell(position: Column) -> Column:
    """The line's cell at a position from 1; null where the line ends before, or for position 0."""
    return F.get("fields", position - 1)


class SurveyFolder:
    """Jobs over the delivered files and their lines. Every method returns a lazy plan."""

    def __init__(self, files: DataFrame, lines: DataFrame):
        prepare_session(files.sparkSession)
        self.files, self.lines = files, lines

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> "SurveyFolder":
        return cls(*[spark.read.parquet(f"{data_dir.rstrip('/')}/{t}.parquet") for t in ("folder_files", "folder_lines")])

    def with_file(self, files: DataFrame) -> DataFrame:
        """Lines with the columns of their file, for files in `files`; there is one row per file and use of it."""
        return self.lines.join(broadcast_if_bounded(files, 2 * self.files.count()), "file_id")

    def named_columns(self) -> Column:
        """Names and positions of a header's fields, without unnamed ones."""
        named = F.filter(header_fields("header_raw"), lambda f: ~f["unnamed"])
        return F.transform(named, lambda f: F.struct(f["column_name"].alias("column_name"), f["position"].alias("position")))

    def current(self) -> DataFrame:
        """Current files with their number of ``data_lines``, the ``longest`` one, and whether they are ``kept``."""
        latest = self.files.groupBy("file_name").agg(F.max_by("file_id", F.struct("delivered_at", "file_id")).alias("file_id"))
        lengths = self.lines.groupBy("file_id").agg(F.count("*").alias("data_lines"), F.max(F.size("fields")).alias("longest"))
        files = self.files.join(latest.select("file_id"), "file_id", "left_semi").join(lengths, "file_id", "left")
        width = F.size(header_fields("header_raw"))
        return files.fillna(0, ["data_lines", "longest"]).withColumn("kept", F.col("longest") <= width)

    def bindings(self) -> DataFrame:
        """Current files with the ``binding`` of their header to the survey columns."""
        return self.current().withColumn("binding", header_binding("header_raw", "encoding", SURVEY_COLUMNS))

    def stacked(self) -> DataFrame:
        """All lines of the kept files, cells under their survey column. ``recuperadas`` names the columns
        that only a lenient look at the header finds; ``outras`` holds the cells of other named fields."""
        files = self.bindings().filter("kept").select("file_id", F.col("file_name").alias(LINEAGE), "binding.*")
        others = F.transform("others", lambda f: F.struct(f["column_name"].alias("coluna"), cell(f["position"]).alias("valor")))
        return self.with_file(files).select(
            LINEAGE, F.col("line_no").alias("linha"),
            *[cell(F.get("positions", F.lit(i))).alias(c) for i, c in enumerate(SURVEY_COLUMNS)],
            F.col("recovered").alias("recuperadas"), F.filter(others, lambda f: f["valor"].isNotNull()).alias("outras"),
        )

    def report_recovery(self) -> None:
        """Log the files that gain columns by the lenient look, and those left out, one line each."""
        files = self.bindings().select("file_name", "kept", F.col("binding.recovered").alias("recovered"))
        for f in files.filter(~F.col("kept") | (F.size("recovered") > 0)).orderBy("file_name").toLocalIterator():
            if f["kept"]:
                log.info("%s: recovered %s", f["file_name"], ", ".join(f["recovered"]))
            else:
                log.warning("%s: left out, a line has more fields than the header", f["file_name"])

    def changes(self) -> DataFrame:
        """What each delivery changed against the one before it of the same name, counting repeated lines.

        Lines are compared by their cells in the columns that both have. Each line is counted once with
        its own file's predecessor and once with its successor, so no line is paired with another."""
        order = Window.partitionBy("file_name").orderBy("delivered_at", "file_id")
        files = self.files.withColumn("named", self.named_columns()).select(
            "file_id", "file_name", "delivered_at", F.struct("file_id", F.col("named.column_name").alias("names"), F.col("named.position").alias("positions")).alias("new")
        )
        pairs = files.withColumn("old", F.lag("new").over(order)).filter("old is not null")
        shared = F.array_intersect("old.names", "new.names")

        def side(name: str) -> DataFrame:
            positions = F.transform(shared, lambda c: F.get(f"{name}.positions", (F.array_position(f"{name}.names", c) - 1).cast("int")))
            return pairs.select(F.col("file_id").alias("pair"), F.col(f"{name}.file_id").alias("file_id"), positions.alias("positions"), F.lit(name).alias("side"))

        lines = self.with_file(side("old").unionByName(side("new")))
        lines = lines.select("pair", "side", F.transform("positions", cell).alias("cells"))
        counts = lines.groupBy("pair", "cells").agg(F.count_if(F.col("side") == "old").alias("before"), F.count_if(F.col("side") == "new").alias("after"))
        both = F.least("before", "after")
        counts = counts.groupBy(F.col("pair").alias("file_id")).agg(
            F.sum(both).alias("linhas_mantidas"), F.sum(F.col("before") - both).alias("linhas_removidas"), F.sum(F.col("after") - both).alias("linhas_novas")
        )
        return pairs.join(counts, "file_id", "left").select(
            "file_id", "file_name", F.col("old.file_id").alias("replaced_file_id"),
            *[F.coalesce(c, F.lit(0)).alias(c) for c in ("linhas_mantidas", "linhas_removidas", "linhas_novas")],
            F.array_except("old.names", "new.names").alias("colunas_perdidas"), F.array_except("new.names", "old.names").alias("colunas_novas"),
        )

    def column_profile(self) -> DataFrame:
        """Per column name of the kept files: how many files and lines have it, and what its cells hold.

        Equal cells are counted together first, so each different text is parsed once."""
        files = self.current().filter("kept").select("file_id", "data_lines", F.explode(self.named_columns()).alias("f"))
        files = files.select("file_id", "data_lines", F.col("f.column_name").alias("coluna"), F.col("f.position").alias("position"))
        columns = files.groupBy("coluna").agg(F.count_distinct("file_id").alias("arquivos"), F.sum("data_lines").alias("linhas"))
        fields = files.groupBy("file_id").agg(F.collect_list(F.struct("coluna", "position")).alias("columns"))
        cells = self.with_file(fields).select("fields", F.explode("columns").alias("f"))
        cells = cells.select("f.coluna", null_if_token(cell(F.col("f.position"))).alias("texto")).filter("texto is not null")
        texts = cells.groupBy("coluna", "texto").agg(F.count("*").alias("n"))
        kind = (
            F.when(strict_bigint("texto").isNotNull(), "inteiros").when(decimal_comma_number("texto").isNotNull(), "decimais")
            .when(dayfirst_date("texto").isNotNull(), "datas").otherwise("textos")
        )
        kinds = ("inteiros", "decimais", "datas", "textos")
        found = texts.withColumn("kind", kind).groupBy("coluna").agg(
            F.sum("n").alias("preenchidas"), *[F.sum(F.when(F.col("kind") == k, F.col("n"))).alias(k) for k in kinds],
            F.count("*").alias("distintos"), F.max(F.length("texto")).cast("bigint").alias("maior_texto"),
        )
        counted = [F.coalesce(c, F.lit(0)).alias(c) for c in ("preenchidas", *kinds, "distintos")]
        return columns.join(found, "coluna", "left").select("coluna", "arquivos", "linhas", *counted, "maior_texto")


def lenient_header_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack the folder, and log which files gained columns and which were left out."""
    folder = SurveyFolder.from_parquet(spark, data_dir)
    folder.report_recovery()
    return folder.stacked()


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return SurveyFolder.from_parquet(spark, data_dir).changes()


def folder_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return SurveyFolder.from_parquet(spark, data_dir).column_profile()
