"""Removal of repeated passages with run-length compressed Burrows-Wheeler indexes.

A byte is removed if it lies in a string of ``LENGTH`` bytes that also starts in a document with
a smaller id. Indexing a whole corpus at once is out of reach, so the work is divided exactly:

1. Every window of ``LENGTH`` bytes is named after the smallest hash of the short strings in it.
   Equal windows have equal names, and neighbouring windows mostly share theirs. Names found in
   several documents are marked in a filter of fixed size.
2. Stretches of windows with a marked name are looked at task by task. Where a task meets a stretch
   again in a later document, all of it is repeated there. Only its first document's stretch is
   sent on, to the bucket of that name, so equal windows always meet. A bucket gets a passage once
   from each batch of rows at most, and besides the stretches that reach beyond it.
3. Each bucket indexes its different stretches: a Burrows-Wheeler transform kept as runs, with
   the smallest document of every class of equal windows sampled where the class begins.
   Stretches stream through the index backwards, which gives the matching row for each of their
   windows and so the first document that holds it.
4. The windows that an earlier document holds are marked in their documents.

A fuller filter sends more stretches to the buckets but changes no result.

Defined cases: a null text is empty; a text shorter than ``LENGTH`` keeps all its bytes; matches
never span documents; equal texts lose everything but in the first of them; a null ``doc_id``
counts as smaller than any other. Rows that repeat a ``doc_id`` are taken as one document. Cuts
may fall inside a character: where a text is asked for, its broken bytes are dropped too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.llm.common import checkpointed, limit_batches, read_table, release_memory

LENGTH = 50
# Bytes hashed together; a window of LENGTH bytes holds LENGTH - HASHED + 1 such strings.
HASHED = 16
# 32 MB: what is sent to every executor, whatever the corpus.
FILTER_BITS = 2**28
# Bytes of stretches that a bucket indexes, before repeats are left out.
BUCKET_BYTES = 4_000_000
# Bytes of text that repeats are looked for in before anything is sent.
SENT_BYTES = 32_000_000
# Bytes handled at a time; longer texts are taken in slices.
SLICE = 500_000
NO_ID = -(2**63)
# Letters sorted by at once, of 9 bits each.
PACKED = 7


def _names(data: np.ndarray) -> np.ndarray:
    """For each window of LENGTH bytes, the smallest hash of the strings in it."""
    h = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    step = 1
    while step < HASHED:
        h = (h[:-step] ^ h[:-step] >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9 + 2 * step) + h[step:]
        step *= 2
    h = (h ^ h >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)
    span, count = 1, LENGTH - HASHED + 1
    while 2 * span <= count:
        h = np.minimum(h[:-span], h[span:])
        span *= 2
    return np.minimum(h[: len(h) - (count - span)], h[count - span :])


def _texts(batch: pa.RecordBatch | pa.Table) -> Iterator[bytes]:
    """The texts of `batch`, one at a time, as a batch may be large."""
    return (t.as_py() or b"" for t in batch.column("text"))


def _joined(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of `batches` in tables of about `size` bytes."""
    held, total = [], 0
    for batch in batches:
        held.append(batch)
        total += batch.nbytes
        if total >= size:
            table = pa.Table.from_batches(held)
            held, total = [], 0
            yield table
    if held:
        yield pa.Table.from_batches(held)


def _slices(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, bytes]]:
    """Text numbers, offsets in them and joined bytes, about SLICE at a time. Slices of one text
    overlap, so that each of its windows is in just one."""
    rows, offsets, parts, size = [], [], [], 0
    for row, text in enumerate(texts):
        for start in range(0, max(len(text) - LENGTH + 1, 0), SLICE):
            part = text[start : start + SLICE + LENGTH - 1]
            rows.append(row)
            offsets.append(start)
            parts.append(part)
            size += len(part)
            if size >= SLICE:
                yield np.array(rows), np.array(offsets), parts
                rows, offsets, parts, size = [], [], [], 0
    if parts:
        yield np.array(rows), np.array(offsets), parts


def stretches(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]]:
    """Runs of windows with one name: their name, text number, offset in the text, first and last
    byte in the joined bytes, and those."""
    for rows, offsets, parts in _slices(texts):
        joined = b"".join(parts)
        names = _names(np.frombuffer(joined, np.uint8))
        lengths = np.array([len(p) for p in parts])
        starts = np.cumsum(lengths) - lengths
        inside = np.ones(len(names) + 1, dtype=bool)  # windows that don't span texts
        for gap in range(1, LENGTH):
            inside[starts[1:] - gap] = False
        at = np.flatnonzero(inside[:-1])
        new = np.flatnonzero(np.concatenate([[True], (names[at[1:]] != names[at[:-1]]) | (np.diff(at) > 1)]))
        first = at[new]
        last = at[np.concatenate([new[1:], [len(at)]]) - 1] + LENGTH
        part = np.searchsorted(starts, first, "right") - 1
        yield names[first], rows[part], offsets[part] + first - starts[part], first, last, joined


class Starts:
    """Where runs start among `count` rows, as a bit for each row, to find the run of a row at once."""

    def __init__(self, starts: np.ndarray, count: int):
        bits = np.zeros(-(-count // 64) * 64, dtype=bool)
        bits[starts] = True
        self.words = np.packbits(bits, bitorder="little").view("<u8")
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)

    def run(self, row: np.ndarray) -> np.ndarray:
        word = row >> 6
        upto = self.words[word] << (63 - (row & 63)).astype(np.uint64)
        return self.before[word] + np.bitwise_count(upto) - 1


class RunIndex:
    """A Burrows-Wheeler transform of several texts as runs, with the least `owner` of every class
    of suffixes that share their first LENGTH bytes."""

    def __init__(self, texts: list[bytes], owners: np.ndarray):
        lengths = np.array([len(t) + 1 for t in texts])
        ends = np.cumsum(lengths) - 1
        letters = np.zeros(ends[-1] + 1, dtype=np.int16)
        number = np.int32 if len(letters) < 2**31 else np.int64
        inner = np.ones(len(letters), dtype=bool)
        inner[ends] = False
        letters[inner] = np.frombuffer(b"".join(texts), np.uint8).astype(np.int16) + 1
        text = np.repeat(np.arange(len(texts), dtype=number), lengths)
        order, classes = self._sorted_suffixes(letters, text, ends.astype(number)[text] - np.arange(len(letters), dtype=number))
        before = np.where(order > 0, letters[order - 1], 0)
        self.starts = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        self.letters = before[self.starts]
        sizes = np.diff(np.concatenate([self.starts, [len(before)]]))
        by_letter = np.argsort(self.letters, kind="stable")
        self.targets = np.empty(len(sizes), dtype=np.int64)
        self.targets[by_letter] = np.cumsum(sizes[by_letter]) - sizes[by_letter]
        self.owners = np.minimum.reduceat(owners[text[order]], classes)
        self.run_starts, self.class_starts = Starts(self.starts, len(order)), Starts(classes, len(order))

    @staticmethod
    def _sorted_suffixes(letters: np.ndarray, text: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in order, and where in it the classes begin that share their first LENGTH bytes.

        Texts end in marks that sort like their numbers. Suffixes are sorted by their first PACKED
        letters, then those still equal by twice as many, and so on."""
        count = len(letters)
        packed, going = np.zeros(count, dtype=np.int64), np.ones(count, dtype=bool)
        for k in range(PACKED):
            packed <<= 9
            packed[: count - k] += letters[k:] * going[: count - k]
            going[: count - k] &= letters[k:] > 0
        order = np.argsort(packed)
        new = np.concatenate([[True], np.diff(packed[order]) != 0])
        del packed, going
        order = order.astype(text.dtype)
        # The rank of a suffix is the place of the first one equal to it so far.
        rank = np.empty(count, dtype=text.dtype)
        rank[order] = np.maximum.accumulate(np.where(new, np.arange(count, dtype=text.dtype), 0))
        depth, classes = PACKED, None
        places = np.flatnonzero(~(new & np.append(new[1:], True)))
        while len(places) or classes is None:
            # Ranks by `depth` letters, here and `ahead`, give ranks by the sum.
            ahead = min(depth, LENGTH - depth) if depth < LENGTH else depth
            equal = order[places]
            then = np.where(left[equal] < depth, text[equal], rank[np.minimum(equal + ahead, count - 1)])
            key = rank[equal].astype(np.int64) * count + then
            sort = np.argsort(key)
            equal, key = equal[sort], key[sort]
            order[places] = equal
            new = np.concatenate([[True], np.diff(key) != 0])[: len(key)]
            rank[equal] = np.maximum.accumulate(np.where(new, places, 0))
            depth += ahead
            if depth == LENGTH:
                classes = np.flatnonzero(rank[order] == np.arange(count, dtype=text.dtype))
            places = places[~(new & np.append(new[1:], True)[: len(new)])]
        return order, classes

    def first_owners(self, texts: list[bytes]) -> np.ndarray:
        """Stream the indexed `texts`, in their order, backwards through the transform. Returns for
        each window of LENGTH bytes, text by text, the least owner of an equal one."""
        lengths = np.array([len(t) for t in texts])
        windows = lengths - LENGTH + 1
        base = np.cumsum(windows) - windows
        out = np.empty(windows.sum(), dtype=np.int64)
        row, text, matched = np.arange(len(texts)), np.arange(len(texts)), 0
        while len(text):
            run = self.run_starts.run(row)
            row = self.targets[run] + row - self.starts[run]
            matched += 1
            if matched >= LENGTH:
                found = self.owners[self.class_starts.run(row)]
                out[base[text] + lengths[text] - matched] = found
            going = lengths[text] > matched
            row, text = row[going], text[going]
        return out


def _pack(*columns) -> bytes:
    return zstandard.compress(b"".join(np.ascontiguousarray(c).tobytes() for c in columns), 1)


def _mapped(docs: DataFrame, function: Callable, schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()

    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)


def _repeated_names(docs: DataFrame, buckets: int) -> tuple[np.ndarray, int]:
    """A filter of the names found in several documents, as packed bits, and how often documents have them."""
    width = -(-FILTER_BITS // buckets // 8) * 8

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, docs_ = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for name, row, *_ in stretches(_texts(batch)):
                names.append(name)
                docs_.append(ids[row])
        names, docs_ = np.concatenate(names), np.concatenate(docs_)
        order = np.lexsort((docs_, names))
        names, docs_ = names[order], docs_[order]
        # Once per document, then once with the number of documents.
        names = names[np.concatenate([[True], (names[1:] != names[:-1]) | (docs_[1:] != docs_[:-1])])[: len(names)]]
        new = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]])[: len(names)])
        names, counts = names[new], np.diff(np.append(new, len(names))).astype(np.uint32)
        bucket = (names % np.uint64(FILTER_BITS)).astype(np.int64) // width
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        blobs = [[c[order[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])] for c in (names, counts)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), *(pa.array(b, pa.binary()) for b in blobs)], ["bucket", "names", "counts"])

    def repeated(table: pa.Table) -> pa.Table:
        names = np.frombuffer(b"".join(table.column("names").to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.uint32)
        names, which = np.unique(names, return_inverse=True)
        counts = np.bincount(which, counts, minlength=len(names))
        bucket = table.column("bucket")[0].as_py()
        bits = np.zeros(width, dtype=bool)
        bits[(names[counts > 1] % np.uint64(FILTER_BITS)).astype(np.int64) - bucket * width] = True
        return pa.table({"bucket": [bucket], "bits": [_pack(np.packbits(bits))], "repeats": [int(counts[counts > 1].sum())]})

    parts = _mapped(docs, collect, "bucket bigint, names binary, counts binary").groupBy("bucket")
    found = {r["bucket"]: r for r in parts.applyInArrow(repeated, "bucket bigint, bits binary, repeats bigint").collect()}
    empty = bytes(width // 8)
    bits = b"".join(zstandard.decompress(found[b]["bits"]) if b in found else empty for b in range(buckets))
    return np.frombuffer(bits, np.uint8), sum(r["repeats"] for r in found.values())


def _bucket_stretches(docs: DataFrame, marked: Broadcast, buckets: int) -> DataFrame:
    """Stretches with a name that several documents hold, by ``bucket``: each different stretch of a batch as
    its first document has it. Rows without ``bytes`` are the ``places`` of those that are repeated there; any
    bucket may pass them on."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _joined(batches, SENT_BYTES):
            ids = batch.column("doc_id").to_numpy()
            held, numbers = [], {}
            for name, row, offset, first, last, joined in stretches(_texts(batch)):
                place = (name % np.uint64(FILTER_BITS)).astype(np.int64)
                chosen = np.flatnonzero(marked.value[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1)
                parts = (joined[a:b] for a, b in zip(first[chosen].tolist(), last[chosen].tolist()))
                which = np.fromiter((numbers.setdefault(p, len(numbers)) for p in parts), np.int64, len(chosen))
                held.append((which, (name[chosen] >> np.uint64(32)).astype(np.int64) % buckets, ids[row[chosen]], offset[chosen]))
            if not numbers:
                continue
            which, bucket, doc, offset = (np.concatenate([h[i] for h in held]) for i in range(4))
            different = np.array([None, *numbers], dtype=object)[1:]
            sizes = np.fromiter(map(len, numbers), np.int64, len(numbers))
            del held, numbers
            owner = np.full(len(different), np.iinfo(np.int64).max)
            np.minimum.at(owner, which, doc)
            again = doc > owner[which]
            rows = [(int(doc[0]) % buckets, 0, _pack(doc[again], offset[again], sizes[which[again]]), b"")]
            which, bucket, doc, offset = (c[~again] for c in (which, bucket, doc, offset))
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            for b in np.flatnonzero(np.diff(cuts)).tolist():
                own = order[cuts[b] : cuts[b + 1]]
                rows.append((b, len(own), _pack(doc[own], offset[own], sizes[which[own]]), zstandard.compress(b"".join(different[which[own]]), 1)))
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["bucket", "n", "places", "bytes"])

    return _mapped(docs, send, "bucket bigint, n bigint, places binary, bytes binary")


def _repeated_in_index(doc: np.ndarray, offset: np.ndarray, which: np.ndarray, different: list[bytes]) -> list[tuple]:
    """Documents, first and last bytes of what an earlier document holds, for stretches at `offset` in `doc`,
    given by their number in `different`."""
    owner = np.full(len(different), np.iinfo(np.int64).max)
    np.minimum.at(owner, which, doc)
    first_owner = RunIndex(different, owner).first_owners(different)
    windows = np.array([len(t) - LENGTH + 1 for t in different])
    base = np.cumsum(windows) - windows
    # All of a stretch is repeated but in its first document.
    again = doc > owner[which]
    found = [(doc[again], offset[again], offset[again] + windows[which[again]] + LENGTH - 1)]
    doc, offset, which = (c[~again] for c in (doc, offset, which))
    count = windows[which]
    row = np.repeat(np.arange(len(which)), count)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    repeated = np.flatnonzero(first_owner[base[which[row]] + inside] < doc[row])
    row, at = row[repeated], inside[repeated]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(row) > 0) | (np.diff(at) > 1)])[: len(row)])
    last = np.concatenate([new[1:], [len(row)]])[: len(new)] - 1
    found.append((doc[row[new]], offset[row[new]] + at[new], offset[row[new]] + at[last] + LENGTH))
    return found


def _search(table: pa.Table) -> pa.Table:
    """The spans of a bucket's stretches that an earlier document holds."""
    docs_, offsets, numbers, which, found = [], [], {}, [], []
    for places, joined in zip(table.column("places"), table.column("bytes")):
        doc, offset, sizes = np.frombuffer(zstandard.decompress(places.as_py()), np.int64).reshape(3, -1)
        if not joined.as_py():
            found.append((doc, offset, offset + sizes))
            continue
        joined, ends = zstandard.decompress(joined.as_py()), np.cumsum(sizes)
        docs_.append(doc)
        offsets.append(offset)
        which += [numbers.setdefault(joined[a:b], len(numbers)) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
    if numbers:
        found += _repeated_in_index(np.concatenate(docs_), np.concatenate(offsets), np.array(which), list(numbers))
    return pa.table([np.concatenate(c) for c in zip(*found)], ["doc_id", "first", "last"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Bytes that an earlier document holds: ``doc_id`` (NO_ID for null), ``first``, ``last``
    (exclusive). Spans of a document may overlap."""
    limit_batches(docs.sparkSession)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits, repeats = _repeated_names(docs, partitions)
    marked = docs.sparkSession.sparkContext.broadcast(bits)
    sent = _bucket_stretches(docs, marked, LENGTH * repeats // BUCKET_BYTES + 1)

    def search(table: pa.Table) -> pa.Table:
        found = _search(table)
        release_memory()
        return found

    return sent.groupBy("bucket").applyInArrow(search, "doc_id bigint, first bigint, last bigint")


def _kept(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """The bytes outside `spans`, and the number of gaps they leave."""
    parts, at, gaps = [], 0, 0
    for first, last in sorted((s["first"], s["last"]) for s in spans):
        if first > at or not gaps:
            parts.append(text[at:first])
            gaps += 1
        at = max(at, last)
    return b"".join([*parts, text[at:]]), gaps


def _with_spans(docs: DataFrame) -> DataFrame:
    """`docs` as a struct column ``row``, with the ``spans`` to remove from its text."""
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"))
    return rows.join(checkpointed(spans.withColumnRenamed("doc_id", "key")), "key", "left").drop("key")


def passage_report(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                text = text or b""
                kept, gaps = _kept(text, spans or [])
                rows.append((len(text), len(text) - len(kept), gaps, hashlib.sha256(kept).hexdigest()))
            columns = [pa.array(c) for c in zip(*rows)] if rows else [pa.array([], t) for t in (*[pa.int64()] * 3, pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    rows = _with_spans(docs.select("doc_id", "text")).selectExpr("cast(row.doc_id as bigint) doc_id", "cast(row.text as binary) text", "spans")
    return rows.mapInArrow(report, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """`docs` with repeated passages cut out of ``text``, without documents left empty by that.

    Other columns are unchanged, but for ``n_chars``, which is counted anew if there is one."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        kept = [t if s is None or t is None else _kept(t.encode(), list(s))[0].decode("utf-8", "ignore") for t, s in zip(texts, spans)]
        return pd.Series(kept, dtype=object)

    rows = _with_spans(docs).withColumn("left", F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(cut("row.text", "spans")))
    rows = rows.filter("spans is null or trim(left) != ''")
    columns = [F.col("left").alias(c) if c.lower() == "text" else F.length("left").cast(t).alias(c) if c.lower() == "n_chars" else F.col(f"row.`{c}`") for c, t in docs.dtypes]
    return rows.select(*columns)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document."""
    return passage_report(read_table(spark, data_dir, "documents"))
