"""Exact de-duplication of texts with two passes over a Bloom filter.

Most texts of a large corpus occur once, so grouping every row by its text's digest would
shuffle the whole corpus to find a few copies. Instead:

1. every digest sets two positions of a filter; positions set more than once are kept as
   bitmaps. The filter is a few bits per document, capped at ``MAX_FILTER_BITS``;
2. a row whose two positions are both kept is possibly repeated. Only such rows are shuffled
   and grouped by their full digest; every other row is certainly unique and passes through.

A fuller filter lets more unique rows take the slow way, but never changes a result. All
steps are DataFrame functions.

Defined cases: a null text counts as empty, texts are compared whole whatever their length,
and of equal texts the row with the largest ``doc_id`` stays. Rows that repeat a ``doc_id``
and its text get the same verdict in ``duplicate_report``; ``drop_duplicates`` keeps one of
them. A null ``doc_id`` counts as smaller than any other. Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.llm.common import checkpointed, lower_ascii, read_table

BITS_PER_ROW = 8
# 64 MB: what is sent to every executor never grows beyond this.
MAX_FILTER_BITS = 2**29
# Bits in one bitmap of Spark's bitmap functions.
BITMAP_BITS = 32768


def text_digest(text: Column) -> Column:
    """SHA-256 in hexadecimal of the text with A-Z lower-cased."""
    return F.sha2(lower_ascii(F.coalesce(text, F.lit(""))), 256)


def _positions(digest: Column, bits: int) -> list[Column]:
    """The two filter positions of a digest, from 1 to `bits`."""
    return [F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(bits)) + 1 for i in range(2)]


def repeated_positions(digests: DataFrame, bits: int) -> DataFrame:
    """Bitmaps of the filter positions that `digests.digest` sets more than once."""
    return (
        digests.select(F.explode(F.array(*_positions(F.col("digest"), bits))).alias("position"))
        .groupBy("position")
        .count()
        .filter("count > 1")
        .groupBy(F.bitmap_bucket_number("position").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("position")).alias("bitmap"))
    )


def with_possible_repeats(rows: DataFrame, repeated: DataFrame, bits: int) -> DataFrame:
    """`rows` with a column ``possibly_repeated``, from the filter over ``rows.digest``."""
    found = F.lit(True)
    for i, position in enumerate(_positions(F.col("digest"), bits)):
        # At most MAX_FILTER_BITS bits in all.
        side = F.broadcast(repeated.select(F.col("bucket").alias(f"bucket{i}"), F.col("bitmap").alias(f"bitmap{i}")))
        rows = rows.join(side, F.bitmap_bucket_number(position) == F.col(f"bucket{i}"), "left")
        bit = F.bitmap_bit_position(position)
        byte = F.substring(F.col(f"bitmap{i}"), (bit / 8).cast("int") + 1, F.lit(1))
        byte = F.conv(F.hex(byte), 16, 10).cast("int")
        found = found & (F.coalesce(F.getbit(byte, (bit % 8).cast("int")), F.lit(0)) == 1)
    return rows.withColumn("possibly_repeated", found).drop("bucket0", "bucket1", "bitmap0", "bitmap1")


def filter_bits(rows: int) -> int:
    return min(MAX_FILTER_BITS, max(BITMAP_BITS, 1 << (BITS_PER_ROW * rows).bit_length()))


def duplicate_report(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (the copy that stays), ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text."""
    digests = checkpointed(docs.select("doc_id", text_digest(F.col("text")).alias("digest")))
    bits = filter_bits(digests.count())
    rows = with_possible_repeats(digests, repeated_positions(digests, bits), bits)
    possible = rows.filter("possibly_repeated")
    # Stored first: the join below then shuffles both sides itself, and adaptive execution can
    # split the rows of a text with very many copies.
    groups = checkpointed(
        possible.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    columns = ["doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")]
    unique = (
        rows.filter("not possibly_repeated")
        .withColumn("keep_id", F.col("doc_id"))
        .withColumn("group_size", F.lit(1).cast("long"))
        .withColumn("kept", F.lit(True))
    )
    grouped = possible.join(groups, "digest").withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
    return unique.select(*columns).unionByName(grouped.select(*columns))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """`docs` with one row per distinct text, all columns unchanged.

    Rows that are certainly unique are not shuffled."""
    digests = checkpointed(docs.select("doc_id", text_digest(F.col("text")).alias("digest")))
    bits = filter_bits(digests.count())
    repeated = checkpointed(repeated_positions(digests, bits))
    keepers = (
        with_possible_repeats(digests, repeated, bits)
        .filter("possibly_repeated")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"))
        .withColumnRenamed("digest", "keep_digest")
    )
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id"), text_digest(F.col("text")).alias("digest"))
    rows = with_possible_repeats(rows, repeated, bits)
    same = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("digest") == F.col("keep_digest"))
    kept = rows.filter("possibly_repeated").join(keepers, same, "left_semi").dropDuplicates(["doc_id", "digest"])
    return rows.filter("not possibly_repeated").select("row.*").union(kept.select("row.*"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of another, and which copy stays."""
    return duplicate_report(read_table(spark, data_dir, "documents"))
