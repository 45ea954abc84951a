"""Read real folders of ';'-separated CSV files into the delivery tables.

This builds what :class:`tabulo.sources.deliveries.Deliveries` describes from files on any
Hadoop-compatible file system:

* the driver lists the folder, and one Spark job finds the first line of every file, so the
  driver opens none;
* files are grouped by (encoding, header bytes) and each group is read with a single
  Spark CSV scan, binding cells by position to that layout's fields;
* a line with more fields than its header has the surplus in ``overflow``, however far it
  goes and even if it is empty, so rejected files are found by the same rule as in the tables;
* cells are filed under the target column their header field normalises to; fields that
  normalise to no target are not kept.

A file starting with a UTF-8 byte-order mark is read as UTF-8, any other with `encoding`
(ISO-8859-1 by default). Spark skips file names starting with '_' or '.'.

Quoted cells may hold line breaks, which takes one task per file. Turn `multi_line` off for
folders of very large files without such cells.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.functions.headers import split_header
from tabulo.operators.joins import broadcast_if_bounded
from tabulo.sources.deliveries import Deliveries
from tabulo.sources.schemas import ACCIDENTS, SURVEYS, target_columns

BOM = b"\xef\xbb\xbf"
FILES_SCHEMA = "file_id bigint, dataset string, file_name string, encoding string, header_raw binary, delivered_at timestamp"
# A field in quotes, or one without.
FIELD = r'(?:"(?:[^"]|"")*"|[^;"]*)'


def _list_csv(spark: SparkSession, folder: str) -> list[tuple[str, str, int, str]]:
    """(path, base name, modification time in ms, path as Spark reports it for a row) of every
    *.csv directly in `folder`. The last one escapes spaces and accents."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/*.csv")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    out = []
    for st in found:
        name = st.getPath().getName()
        if st.isFile() and not name.startswith(("_", ".")):
            out.append((st.getPath().toString(), name, st.getModificationTime(), st.getPath().toUri().toString()))
    return sorted(out)


def first_lines(spark: SparkSession, paths: list[str]) -> dict[str, bytes]:
    """The first line of each file as bytes, by path as Spark reports it; none for empty files.

    Read as ISO-8859-1 every byte is a character, and reading files as streams keeps byte-order marks. Rows
    of a file are numbered in order, so the least number is that of its first line."""
    if not paths:
        return {}
    # One cell a line: no quotes, and a separator that headers don't hold.
    whole = {"encoding": "ISO-8859-1", "multiLine": "true", "quote": "", "sep": "\x01"}
    lines = spark.read.options(**whole).schema("line string").csv(paths)
    lines = lines.select("line", F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("row"))
    first = lines.groupBy("path").agg(F.min_by("line", "row").alias("line"))
    return {r["path"]: (r["line"] or "").encode("latin-1") for r in first.collect()}


def surplus_fields(record: Column, width: int) -> Column:
    """What a record's text holds after `width` fields; null if it has no more than that."""
    head = f"^{FIELD}(?:;{FIELD}){{{width - 1}}};"
    return F.when(record.rlike(head), F.regexp_replace(record, head, ""))


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    dataset: str,
    first_file_id: int = 0,
    encoding: str = "ISO-8859-1",
    multi_line: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """(source_files rows, data rows) of one CSV folder of `dataset`."""
    targets = target_columns(dataset)
    listed = _list_csv(spark, folder)
    headers = first_lines(spark, [path for path, *_ in listed])
    files = []
    for i, (path, name, mtime, uri) in enumerate(listed):
        header = headers.get(uri, b"")
        enc = "UTF-8-BOM" if header.startswith(BOM) else encoding
        files.append((first_file_id + i, dataset, name, enc, header, dt.datetime.fromtimestamp(mtime / 1000, dt.timezone.utc), path, uri))
    files_df = spark.createDataFrame([f[:6] for f in files], FILES_SCHEMA)

    rows_schema = "file_id bigint, " + ", ".join(f"{c} string" for c in targets) + ", overflow string"
    layouts: dict[tuple[str, bytes], list[tuple[int, str, str]]] = {}
    for file_id, _, _, enc, header, _, path, uri in files:
        layouts.setdefault((enc, header), []).append((file_id, path, uri))

    parts = []
    for (enc, header), members in layouts.items():
        fields = split_header(header)
        width = len(fields)
        # Spark keeps the text of a record whose number of fields isn't the header's.
        schema = ", ".join(f"_c{i} string" for i in range(width)) + ", _record string"
        reader = spark.read.options(
            header="true", sep=";", quote='"', escape='"', encoding="UTF-8" if enc.startswith("UTF-8") else enc,
            multiLine=str(multi_line).lower(), mode="PERMISSIVE", columnNameOfCorruptRecord="_record", columnPruning="false",
        ).schema(schema)
        raw = reader.csv([p for _, p, _ in members]).withColumn("_path", F.col("_metadata.file_path"))
        position = {f["column_name"]: f["position"] for f in fields if not f["unnamed"]}
        ids = spark.createDataFrame([(fid, uri) for fid, _, uri in members], "file_id bigint, _path string")
        cols = [F.col(f"_c{position[c] - 1}").alias(c) if c in position else F.lit(None).cast("string").alias(c) for c in targets]
        # The first cell only stands in so that Spark never reads the records' text alone, which it refuses.
        surplus = F.when(F.col("_record").isNotNull(), surplus_fields(F.coalesce("_record", "_c0"), width))
        part = raw.join(broadcast_if_bounded(ids, len(members)), "_path").select("file_id", *cols, surplus.alias("overflow"))
        parts.append(part)
    if not parts:
        return files_df, spark.createDataFrame([], rows_schema)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return files_df, rows


def deliveries_from_csv_folders(
    spark: SparkSession, accidents_folder: str, surveys_folder: str, encoding: str = "ISO-8859-1", multi_line: bool = True
) -> Deliveries:
    """The delivery tables of an accident folder and a survey folder of CSV files.

    Each file is one current delivery (a folder holds one file per name).
    """
    acc_files, acc_rows = read_csv_folder(spark, accidents_folder, ACCIDENTS, 0, encoding, multi_line)
    n = acc_files.count()
    sur_files, sur_rows = read_csv_folder(spark, surveys_folder, SURVEYS, n, encoding, multi_line)
    return Deliveries(acc_files.unionByName(sur_files), acc_rows, sur_rows)
