"""CSV publishing: ';'-separated UTF-8 part files with a header, under a name.

Each publication goes to a fresh ``<folder>/<name>/run-<UTC time>-<id>/`` folder, and what is
published under a name is its newest finished run (the one with a ``_SUCCESS`` marker). So a new
publication replaces the earlier one completely and at once, readers of the earlier one are not
disturbed, and this code deletes nothing.

Values are formatted before writing so that they read back to the same values: dates as
``yyyy-MM-dd``, doubles as the plain decimal Java prints (no exponent), nulls as empty
fields. Spark's CSV writer quotes fields that hold the separator, a quote or a line break
and doubles inner quotes; leading and trailing spaces are kept.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulo.session import checkpoint_dir

_SCI = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def plain_double(c: Column) -> Column:
    """A double as decimal text without an exponent: 1.0E-5 gives '0.00001'.

    Java already prints the shortest round-tripping digits; only the exponent form
    (|x| < 1e-3 or |x| >= 1e7) is rewritten, by moving the decimal point.
    """
    s = c.cast("string")
    sign = F.regexp_extract(s, _SCI, 1)
    digits = F.concat(F.regexp_extract(s, _SCI, 2), F.regexp_replace(F.regexp_extract(s, _SCI, 3), "0+$", ""))
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    exp = F.regexp_extract(s, _SCI, 4).cast("int")
    ndig = F.length(digits)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    padded = F.rpad(digits, F.greatest(ndig, exp + 1), "0")
    int_part = F.substring(padded, 1, exp + 1)
    frac = F.substring(padded, exp + 2, 1_000_000)
    large = F.concat(sign, int_part, F.lit("."), F.when(frac == "", F.lit("0")).otherwise(frac))
    return F.when(~s.rlike(_SCI), s).when(exp < 0, small).otherwise(large)


def as_csv_text(df: DataFrame) -> DataFrame:
    """Every column as the text it is written as."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = plain_double(c.cast("double"))
        elif isinstance(f.dataType, T.TimestampType):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def csv_options(sep: str = ";") -> dict[str, str]:
    return {
        "header": "true",
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "encoding": "UTF-8",
        "nullValue": "",
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "lineSep": "\n",
        # Else cells that start with '#' are quoted too.
        "comment": "\x01",
    }


def new_run_path(folder: str, name: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{folder.rstrip('/')}/{name}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def published_folder(spark: SparkSession) -> str:
    """Where jobs publish that are given no folder."""
    return f"{checkpoint_dir(spark)}/published"


def publish_csv(df: DataFrame, folder: str, name: str, sep: str = ";", compression: str = "none") -> str:
    """Write `df` as a new CSV run under ``<folder>/<name>/`` and return the run's path.

    `compression` may be gzip, for tables whose text repeats itself and is many times as large as the data read."""
    path = new_run_path(folder, name)
    as_csv_text(df).write.mode("errorifexists").options(**csv_options(sep)).option("compression", compression).csv(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once as Parquet under the shared checkpoint folder and read back, for jobs that report
    on a result before returning it."""
    path = new_run_path(checkpoint_dir(df.sparkSession), name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def latest_run(spark: SparkSession, folder: str, name: str) -> str:
    """The newest finished run under ``<folder>/<name>/``."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}/run-*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = sorted(s.getPath().getParent().toString() for s in fs.globStatus(pattern) or [])
    if not done:
        raise FileNotFoundError(f"nothing is published as {name} in {folder}")
    return done[-1]


def read_published(spark: SparkSession, folder: str, name: str, schema: T.StructType | str, sep: str = ";") -> DataFrame:
    """What is published under a name, with declared types; empty fields are null."""
    path = latest_run(spark, folder, name)
    return spark.read.options(**csv_options(sep)).option("multiLine", "true").schema(schema).csv(path)


def csv_records(published: DataFrame, sep: str = ";") -> DataFrame:
    """The text ``line`` of each record in the files, from its cells as `read_published` gives them in text
    columns. A record whose cells hold line breaks is one row."""
    special = f"[{sep}\"\r\n]"

    def field(c: str) -> Column:
        text = F.coalesce(F.col(c), F.lit(""))
        return F.when(text.rlike(special), F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)

    return published.select(F.concat_ws(sep, *[field(c) for c in published.columns]).alias("line"))
