"""Token ids of a corpus as compact, seekable files in document order.

Documents are range-partitioned by ``doc_id``, encoded, and written as segments of about a
million ids. A segment stores its ids in blocks by patched frame of reference:

* the block's minimum is subtracted from its ids;
* the differences are packed at the width that fits ``PERCENTILE`` of them;
* the others, the exceptions, are packed at that width too and listed with their full value;
* an index of block starts lets a reader decode any range without the rest.

Segments are rows of a Parquet table, so that Spark's committer makes a write whole or absent
and any storage Spark reaches will do. A lost executor only repeats its own segments.

Defined cases: a null text is empty and takes only the end id; documents follow one another
by ``doc_id``, null first, and rows that repeat a ``doc_id`` stand side by side; an empty table
gives no segments. Texts of any length are encoded whole; one document never spans segments.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulo.llm.common import limit_batches, read_table
from tabulo.llm.subwords import tokenizer_file, word_encoder
from tabulo.session import checkpoint_dir

BLOCK = 256
PERCENTILE = 0.9
SEGMENT_IDS = 1_000_000
HEADER = np.dtype([("minimum", "<u4"), ("start", "<u4"), ("width", "u1"), ("exceptions", "<u2")])


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of BLOCK values as rows of 32-bit words, `width` bits a value."""
    columns = np.ascontiguousarray(values.T, dtype=np.uint64)
    words = np.zeros((BLOCK * width // 32 + 1, len(values)), dtype=np.uint64)
    for i, column in enumerate(columns):
        word, shift = divmod(i * width, 32)
        shifted = column << np.uint64(shift)
        words[word] |= shifted & np.uint64(0xFFFFFFFF)
        words[word + 1] |= shifted >> np.uint64(32)
    return words[:-1].T.astype("<u4")


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    columns = np.zeros((BLOCK * width // 32 + 1, len(words)), dtype=np.uint64)
    columns[:-1] = words.T
    out = np.empty((BLOCK, len(words)), dtype=np.uint32)
    mask = np.uint64((1 << width) - 1)
    for i in range(BLOCK):
        word, shift = divmod(i * width, 32)
        out[i] = ((columns[word] | columns[word + 1] << np.uint64(32)) >> np.uint64(shift)) & mask
    return out.T


def encode_ids(ids: np.ndarray) -> bytes:
    """Unsigned 32-bit ids as one segment."""
    count = len(ids)
    blocks = -(-count // BLOCK)
    padded = np.full(blocks * BLOCK, ids[-1] if count else 0, dtype=np.uint32)
    padded[:count] = ids
    values = padded.reshape(blocks, BLOCK)
    head = np.zeros(blocks, dtype=HEADER)
    if not blocks:
        return np.array([0], "<u4").tobytes()
    head["minimum"] = values.min(axis=1)
    values = values - head["minimum"][:, None]
    common = np.partition(values, int(PERCENTILE * (BLOCK - 1)), axis=1)[:, int(PERCENTILE * (BLOCK - 1))]
    head["width"] = np.ceil(np.log2(common.astype(np.float64) + 1)).astype(np.uint8)
    limit = (np.uint64(1) << head["width"].astype(np.uint64))[:, None]
    rows, places = np.nonzero(values >= limit)
    head["exceptions"] = np.bincount(rows, minlength=blocks)
    sizes = head["width"].astype(np.int64) * (BLOCK // 32)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    head["start"] = starts[:-1]
    words = np.zeros(starts[-1], dtype="<u4")
    for width in np.unique(head["width"][head["width"] > 0]):
        chosen = np.flatnonzero(head["width"] == width)
        packed = _pack(values[chosen] & np.uint32((1 << int(width)) - 1), int(width))
        words[starts[chosen][:, None] + np.arange(packed.shape[1])] = packed
    parts = [np.array([count], "<u4"), head, words, places.astype(np.uint8), values[rows, places].astype("<u4")]
    return b"".join(p.tobytes() for p in parts)


def decode_ids(segment: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids `first` to `last` (exclusive) of a segment; reads only their blocks."""
    count = int(np.frombuffer(segment, "<u4", 1)[0])
    last = count if last is None else min(last, count)
    if first >= last:
        return np.empty(0, np.uint32)
    blocks = -(-count // BLOCK)
    head = np.frombuffer(segment, HEADER, blocks, 4)
    at = 4 + blocks * HEADER.itemsize
    total = int(head["start"][-1]) + int(head["width"][-1]) * (BLOCK // 32)
    words = np.frombuffer(segment, "<u4", total, at)
    listed = np.concatenate([[0], np.cumsum(head["exceptions"], dtype=np.int64)])
    places = np.frombuffer(segment, np.uint8, listed[-1], at + 4 * total)
    values = np.frombuffer(segment, "<u4", listed[-1], at + 4 * total + listed[-1])
    low, high = first // BLOCK, -(-last // BLOCK)
    head = head[low:high]
    out = np.zeros((high - low, BLOCK), dtype=np.uint32)
    for width in np.unique(head["width"][head["width"] > 0]):
        chosen = np.flatnonzero(head["width"] == width)
        span = np.arange(int(width) * (BLOCK // 32))
        out[chosen] = _unpack(words[head["start"][chosen].astype(np.int64)[:, None] + span], int(width))
    rows = np.repeat(np.arange(high - low), head["exceptions"])
    out[rows, places[listed[low] : listed[high]]] = values[listed[low] : listed[high]]
    out += head["minimum"][:, None]
    return out.reshape(-1)[first - low * BLOCK : last - low * BLOCK]


# `before` counts the ids in earlier segments of the shard.
SEGMENTS = "shard int, segment int, before bigint, doc_ids array<bigint>, lengths array<bigint>, n_ids bigint, ids binary"


def write_token_files(docs: DataFrame, path: str, tokenizer, end_id: int) -> None:
    """Write the token ids of `docs`, each followed by `end_id`, to a new table at `path`.

    `tokenizer` is a broadcast tokenizer file."""
    limit_batches(docs.sparkSession)
    end = end_id.to_bytes(4, "little")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = word_encoder(tokenizer.value), TaskContext.get().partitionId()
        number, before, names, parts, held = 0, 0, [], [], 0

        def flush() -> pa.RecordBatch:
            lengths = [len(p) // 4 for p in parts]
            ids = encode_ids(np.frombuffer(b"".join(parts), "<u4"))
            row = {"shard": shard, "segment": number, "before": before, "doc_ids": names, "lengths": lengths, "n_ids": held, "ids": ids}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            texts = (t.as_py() or "" for t in batch.column("text"))
            for name, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts)):
                names.append(name)
                parts.append(ids + end)
                held += len(ids) // 4 + 1
                if held >= SEGMENT_IDS:
                    yield flush()
                    number, before, names, parts, held = number + 1, before + held, [], [], 0
        if names:
            yield flush()

    kinds = {"shard": pa.int32(), "segment": pa.int32(), "before": pa.int64(), "n_ids": pa.int64(), "ids": pa.binary()}
    listed = {"doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64())}
    schema = pa.schema([(k, (kinds | listed)[k]) for k in ("shard", "segment", "before", "doc_ids", "lengths", "n_ids", "ids")])
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(segments, SEGMENTS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The segments at `path` with ``start``, the number of ids before each."""
    table = spark.read.schema(SEGMENTS).parquet(path)
    # One row per task that wrote, so the window over all of them and the broadcast stay small.
    shards = table.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("shard_ids").over(earlier), F.lit(0)).alias("shard_start"))
    return table.join(F.broadcast(shards), "shard").withColumn("start", F.expr("before + shard_start")).drop("before", "shard_start")


def document_digests(segments: DataFrame) -> DataFrame:
    """Per document of the decoded `segments`: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = memoryview(decode_ids(row["ids"]).astype("<u4").tobytes())
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [row["doc_ids"], starts + row["start"], row["lengths"], sums]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    return segments.select("doc_ids", "lengths", "ids", "start").mapInArrow(
        digests, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' token ids to files and report what the files hold."""
    path = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    tokenizer = tokenizer_file(spark, "word_bpe_49k.json")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer, end_id=2)
    return document_digests(read_token_files(spark, path))
