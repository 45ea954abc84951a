"""How often each word occurs in each document, as a sparse matrix over a whole corpus.

The matrix is cut into shards of documents, each in compressed sparse row form: where a row begins,
the terms in it, and their counts. Terms are numbered the same way in every shard:

1. tasks count their documents' words, numbering words as they come, about SHARD_BYTES of text at
   a time;
2. every shard sends its different words, once each, to buckets by their checksum. A bucket numbers
   its words, whichever shards they come from;
3. the numbers go back to the shards and replace those of step 1.

Words are what white space (tab to carriage return, and space) leaves, told apart by case. The
number of buckets follows from the bytes of words sent, so that none outgrows a task.

Defined cases: a null text is empty and has an empty row; a text is one row whatever its length;
repeated rows each get one; an empty table gives no shards.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulo.llm.common import checkpointed

# Text in a shard, unless one document alone is longer.
SHARD_BYTES = 8_000_000
# Words that a bucket numbers.
BUCKET_BYTES = 8_000_000


def pack_rows(lengths: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> bytes:
    """Rows of `lengths` different terms as one compressed shard."""
    head = np.array([len(lengths), terms.itemsize], "<i8")
    return zstandard.compress(b"".join(a.tobytes() for a in (head, lengths.astype("<i4"), terms, counts.astype("<i4"))), 1)


def unpack_rows(shard: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each row begins (and the last one ends), the terms of all rows, and their counts."""
    data = zstandard.decompress(shard)
    rows, size = np.frombuffer(data, "<i8", 2)
    starts = np.concatenate([[0], np.cumsum(np.frombuffer(data, "<i4", rows, 16), dtype=np.int64)])
    at = 16 + 4 * rows
    return starts, np.frombuffer(data, f"<i{size}", starts[-1], at), np.frombuffer(data, "<i4", starts[-1], at + size * starts[-1])


def _by_bucket(words: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts words of one bucket together, and where each bucket begins in it."""
    bucket = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % buckets
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def _count_words(docs: DataFrame) -> DataFrame:
    """Shards with their own numbering: ``shard``, ``rows``, ``matrix``, and ``words`` in the order
    of their numbers."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId(), count()
        rows, lengths, terms, counts, size = [], [], [], [], 0
        numbers: dict[bytes, int] = defaultdict(count().__next__)

        def shard() -> pa.RecordBatch:
            held = pa.concat_arrays(rows)
            listed = pa.ListArray.from_arrays(pa.array([0, len(held)], pa.int32()), held)
            matrix = pack_rows(np.array(lengths), np.concatenate(terms), np.concatenate(counts))
            columns = [pa.array([(task << 32) + next(made)]), listed, pa.array([matrix]), pa.array([b" ".join(numbers)])]
            return pa.RecordBatch.from_arrays(columns, ["shard", "rows", "matrix", "words"])

        for batch in batches:
            first = 0
            for i, text in enumerate(batch.column("text")):
                text = text.as_py() or b""
                words = text.split()
                found, times = np.unique(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)), return_counts=True)
                lengths.append(len(found))
                terms.append(found)
                counts.append(times.astype(np.int32))
                size += len(text)
                if size >= SHARD_BYTES:
                    rows.append(batch.column("row").slice(first, i + 1 - first))
                    yield shard()
                    rows, lengths, terms, counts, size, first = [], [], [], [], 0, i + 1
                    numbers.clear()
                    numbers.default_factory = count().__next__
            if first < batch.num_rows:
                rows.append(batch.column("row").slice(first))
        if lengths:
            yield shard()

    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), F.col("text").cast("binary").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(shards, f"shard bigint, rows array<{kind}>, matrix binary, words binary")


def _number_words(shards: DataFrame, buckets: int) -> DataFrame:
    """``shard``, ``bucket`` and the corpus-wide numbers of the shard's words in that bucket."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, words in zip(batch.column("shard"), batch.column("words")):
                words = words.as_py().split()
                order, cuts = _by_bucket(words, buckets)
                ordered = [words[i] for i in order.tolist()]
                filled = np.flatnonzero(np.diff(cuts)).tolist()
                parts = [b" ".join(ordered[cuts[b] : cuts[b + 1]]) for b in filled]
                columns = [pa.array(filled, pa.int64()), pa.array([shard.as_py()] * len(filled), pa.int64()), pa.array(parts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "shard", "words"])

    def number(table: pa.Table) -> pa.Table:
        numbers: dict[bytes, int] = defaultdict(count().__next__)
        bucket, found = table.column("bucket")[0].as_py(), []
        for words in table.column("words"):
            words = words.as_py().split()
            ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
            found.append((ids * buckets + bucket).tobytes())
        return pa.table({"shard": table.column("shard"), "bucket": table.column("bucket"), "ids": pa.array(found, pa.binary())})

    sent = shards.select("shard", "words").mapInArrow(send, "bucket bigint, shard bigint, words binary")
    return sent.groupBy("bucket").applyInArrow(number, "shard bigint, bucket bigint, ids binary")


def document_term_matrix(docs: DataFrame) -> DataFrame:
    """Shards of the matrix of `docs`: ``shard``; ``rows``, the documents' columns other than ``text``,
    row by row; and ``matrix``, to be read with `unpack_rows`."""
    shards = checkpointed(_count_words(docs))
    sent = shards.agg(F.sum(F.length("words"))).first()[0] or 0
    buckets = sent // BUCKET_BYTES + 1
    ids = _number_words(shards, buckets).groupBy("shard").agg(F.collect_list(F.struct("bucket", "ids")).alias("ids"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrices = []
            for matrix, words, ids in zip(*(batch.column(c) for c in ("matrix", "words", "ids"))):
                order, _ = _by_bucket(words.as_py().split(), buckets)
                numbers = np.empty(len(order), dtype=np.int64)
                parts = sorted((r["bucket"], r["ids"]) for r in ids.as_py() or [])
                numbers[order] = np.frombuffer(b"".join(p for _, p in parts), np.int64)
                starts, terms, counts = unpack_rows(matrix.as_py())
                matrices.append(pack_rows(np.diff(starts), numbers[terms], counts))
            yield pa.RecordBatch.from_arrays([batch.column("shard"), batch.column("rows"), pa.array(matrices, pa.binary())], ["shard", "rows", "matrix"])

    kind = shards.schema["rows"].dataType.simpleString()
    joined = shards.join(ids, "shard", "left")
    return joined.mapInArrow(encode, f"shard bigint, rows {kind}, matrix binary")


def word_counts(matrix: DataFrame) -> DataFrame:
    """One row per document of a matrix: its columns, ``n_words`` (the sum of its matrix row) and
    ``n_different`` (the number of terms in it)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in zip(batch.column("rows"), batch.column("matrix")):
                starts, _, counts = unpack_rows(matrix.as_py())
                upto = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
                columns = [rows.values, pa.array(np.diff(upto[starts])), pa.array(np.diff(starts))]
                yield pa.RecordBatch.from_arrays(columns, ["row", "n_words", "n_different"])

    kind = matrix.schema["rows"].dataType.elementType.simpleString()
    counted = matrix.select("rows", "matrix").mapInArrow(measure, f"row {kind}, n_words bigint, n_different bigint")
    return counted.select("row.*", "n_words", "n_different")
