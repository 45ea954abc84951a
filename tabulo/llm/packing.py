"""Best-fit packing of documents into training sequences of fixed length.

Documents longer than a sequence are cut; everything else stays whole. How the pieces are
combined depends only on how many there are of each length, so a plan over this histogram (at
most one entry per length) packs a corpus of any size:

1. pieces above one third of a sequence are matched greedily, the longest with the longest
   that still fits. Three of them never fit, so a sequence takes two at most;
2. shorter pieces, longest first, go where they leave the least room.

Tasks number their pieces of each length, and the plan turns a length and a number into a
sequence and a place in it. No text or token id is shuffled.

Defined cases: a null text is empty and holds only the end id; a text of any length is encoded
whole and cut, where only its first piece may be shorter than a sequence; repeated rows are
packed like others; an empty table gives no sequences.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulo.llm.common import checkpointed, limit_batches, read_table, release_memory
from tabulo.llm.subwords import tokenizer_file, word_encoder

SEQUENCE_IDS = 1024


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Fill sequences with ``counts[length]`` pieces of each length.

    Returns (number of sequences, lengths in each of them)."""
    left = {n: c for n, c in counts.items() if c}
    # Sequences by the room they have left, as (number, lengths).
    open_: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    rooms: list[int] = []

    def put(number: int, lengths: tuple[int, ...]) -> None:
        room = capacity - sum(lengths)
        if number:
            if not open_.setdefault(room, []):
                insort(rooms, room)
            open_[room].append((number, lengths))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        i = bisect_left(large, capacity - longest + 1) - 1
        if i == len(large) - 1 and left[longest] == 1:
            i -= 1  # the last of its length can't be its own partner
        if i < 0:
            put(left.pop(longest), (longest,))
            large.pop()
            continue
        other = large[i]
        number = left[longest] // 2 if other == longest else min(left[longest], left[other])
        put(number, (longest, other))
        for n in (longest, other):
            left[n] -= number
        for n in {longest, other}:
            if not left[n]:
                del left[n]
                large.remove(n)
    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            i = bisect_left(rooms, length)
            if i == len(rooms):
                each = capacity // length
                put(count // each, (length,) * each)
                put(min(1, count % each), (length,) * (count % each))
                break
            room = rooms[i]
            number, lengths = open_[room].pop()
            if not open_[room]:
                rooms.pop(i)
            used = min(number, count)
            put(used, (*lengths, length))
            if used < number:
                put(number - used, lengths)
            count -= used
    return [sequence for room in sorted(open_) for sequence in open_[room]]


def _slots(plan: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Where pieces go: for each length, runs of piece numbers with the run's first sequence and
    the offset in it; sorted by length and first number."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for number, lengths in plan:
        offset = 0
        for length in lengths:
            first = taken.get(length, 0)
            taken[length] = first + number
            rows.append(((length << 44) + first, first, sequence, offset))
            offset += length
        sequence += number
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


PIECES = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"]


def cut_pieces(docs: DataFrame, tokenizer, end_id: int, capacity: int = SEQUENCE_IDS) -> DataFrame:
    """Documents as pieces of at most `capacity` ids, numbered by length within each task."""
    limit_batches(docs.sparkSession)
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = word_encoder(tokenizer.value), TaskContext.get().partitionId()
        numbers = [0] * (capacity + 1)
        for batch in batches:
            rows = []
            texts = (t.as_py() or "" for t in batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts)):
                ids = memoryview(ids + end)
                total = len(ids) // 4
                start, stop, piece = 0, (total - 1) % capacity + 1, 0
                while start < total:
                    length = stop - start
                    crc = zlib.crc32(ids[4 * start : 4 * stop])
                    rows.append((doc_id, piece, start, length, crc, task, numbers[length]))
                    numbers[length] += 1
                    start, stop, piece = stop, stop + capacity, piece + 1
            columns = list(zip(*rows)) or [()] * len(PIECES)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], PIECES)
        release_memory()

    schema = ", ".join(f"{c} bigint" for c in PIECES)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer, end_id: int, capacity: int = SEQUENCE_IDS) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start`` and ``length`` in its document,
    ``ids_crc32``, and its ``sequence_id`` and ``offset`` there."""
    pieces = checkpointed(cut_pieces(docs, tokenizer, end_id, capacity))
    by_task = checkpointed(pieces.groupBy("task", "length").agg(F.count("*").alias("pieces")))
    counts = {r["length"]: r["pieces"] for r in by_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    slots = _slots(plan_sequences(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = by_task.select("task", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("number").to_numpy()
            run = slots[np.searchsorted(slots[:, 0], (batch.column("length").to_numpy() << 44) + number, "right") - 1]
            columns = [batch.column(c) for c in PIECES[:5]]
            columns += [pa.array(run[:, 2] + number - run[:, 1]), pa.array(run[:, 3])]
            yield pa.RecordBatch.from_arrays(columns, [*PIECES[:5], "sequence_id", "offset"])

    numbered = pieces.join(by_task, ["task", "length"]).withColumn("number", F.expr("number + before"))
    schema = ", ".join(f"{c} bigint" for c in [*PIECES[:5], "sequence_id", "offset"])
    placed = numbered.select(*PIECES[:5], "number").mapInArrow(place, schema)
    return placed.withColumn("piece", F.col("piece").cast("int"))


def pack_with_end_id(docs: DataFrame) -> DataFrame:
    """Pack `docs` with the byte-level tokenizer and end id 2."""
    return pack_documents(docs, tokenizer_file(docs.sparkSession, "byte_bpe_50k.json"), end_id=2)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 ids."""
    return pack_with_end_id(read_table(spark, data_dir, "documents"))
