"""How the vocabulary of each source differs from that of others in its language.

1. A first pass counts, exactly, in how many documents of its language each term occurs. Terms in
   at least LEAST_DOCUMENTS are kept.
2. The kept terms of a language are dealt to shards, and each shard gets a minimal perfect hash that
   also holds its terms, so that other words are told apart.
3. Hashes are broadcast, at most about BROADCAST_BYTES at a time, and a second pass over the texts
   counts terms in dense slots: one for each term of a shard and each group of language and source.
4. Shard by shard, the slots of all sources of a language are compared. In a group with N kept
   occurrences of V terms, a term that occurs n times has the share p = 1 + floor(SCALE * (n + 2) /
   (N + 2 * V)). Shares p and q differ by floor((p - q)^2 / (p + q)).

Terms are runs of letters: a-z, A-Z lower-cased, and all characters outside ASCII.

Defined cases: null texts, languages and sources are empty; rows that repeat a ``doc_id`` are
documents of their own; a source without kept terms has equal shares; in a language without kept
terms nothing differs; the only source of a language is compared with the language alone. Texts of
any length are read whole. An empty table gives no rows.
"""

from __future__ import annotations

import pickle
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulo.llm.common import checkpointed, read_table
from tabulo.llm.perfect_hash import PerfectHash

LEAST_DOCUMENTS = 10
SCALE = 1_000_000_000
# Terms reported for each group.
TOP_TERMS = 10
SHARD_TERMS = 4096
BROADCAST_BYTES = 32_000_000
# Different words, and slots, that a task holds before it sends them on.
HELD_WORDS, HELD_SLOTS = 300_000, 8_000_000
# Every byte of a text as it counts for terms: letters A-Z lower-cased, others outside a-z blank.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(LETTERS).split()


def _groups(docs: DataFrame) -> DataFrame:
    return docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")], F.col("text").cast("binary").alias("text"))


def frequent_terms(docs: DataFrame) -> DataFrame:
    """``lang`` and ``term``, for terms that at least LEAST_DOCUMENTS documents of a language hold."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, found in held.items():
                columns = [pa.array([lang] * len(found)), pa.array(found.keys(), pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "documents"])
            held.clear()

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                held[lang].update(set(_terms(text.as_py())))
            if sum(map(len, held.values())) > HELD_WORDS:
                yield from flush()
        yield from flush()

    counts = _groups(docs).select("lang", "text").mapInArrow(count, "lang string, term string, documents bigint")
    counts = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"))
    return counts.filter(F.col("documents") >= LEAST_DOCUMENTS).select("lang", "term")


def hash_terms(terms: DataFrame) -> DataFrame:
    """Perfect hashes of `terms` in shards: ``lang``, ``shard`` of ``shards`` in that language, ``hash``."""

    def build(table: pa.Table) -> pa.Table:
        keys = table.column("term").cast(pa.binary()).to_pylist()
        return table.slice(0, 1).select(["lang", "shard", "shards"]).append_column("hash", pa.array([pickle.dumps(PerfectHash(keys))]))

    sizes = terms.groupBy("lang").agg(F.ceil(F.count("*") / SHARD_TERMS).alias("shards"))
    dealt = terms.join(sizes, "lang").withColumn("shard", F.crc32(F.col("term").cast("binary")) % F.col("shards"))
    return dealt.groupBy("lang", "shard").applyInArrow(build, "lang string, shard bigint, shards bigint, hash binary")


def _count_slots(docs: DataFrame, hashes: Broadcast) -> DataFrame:
    """``lang``, ``source``, ``shard``, ``slot`` and ``n``, as counted by each task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: dict[str, dict[int, PerfectHash]] = defaultdict(dict)
        total: dict[str, int] = {}
        for lang, shard, number, hashed in hashes.value:
            shards[lang][shard], total[lang] = pickle.loads(hashed), number
        held: dict[tuple[str, str], Counter] = defaultdict(Counter)
        slots: dict[tuple[str, str, int], np.ndarray] = {}

        def increment() -> None:
            for (lang, source), found in held.items():
                words, times = list(found), np.fromiter(found.values(), np.int64, len(found))
                shard = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % total[lang]
                order = np.argsort(shard, kind="stable")
                cuts = np.searchsorted(shard[order], np.arange(total[lang] + 1))
                for number, hashed in shards[lang].items():
                    own = order[cuts[number] : cuts[number + 1]]
                    slot = hashed.numbers([words[i] for i in own.tolist()])
                    dense = slots.setdefault((lang, source, number), np.zeros(len(hashed.keys), dtype=np.int64))
                    dense[slot[slot >= 0]] += times[own[slot >= 0]]
            held.clear()

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source, shard), dense in slots.items():
                used = np.flatnonzero(dense)
                columns = [pa.array([v] * len(used), t) for v, t in ((lang, pa.string()), (source, pa.string()), (shard, pa.int64()))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(used), pa.array(dense[used])], ["lang", "source", "shard", "slot", "n"])
            slots.clear()

        for batch in batches:
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text")):
                if lang in shards:
                    held[lang, source].update(_terms(text.as_py()))
            if sum(map(len, held.values())) > HELD_WORDS:
                increment()
            if sum(map(len, slots.values())) > HELD_SLOTS:
                yield from flush()
        increment()
        yield from flush()

    return _groups(docs).mapInArrow(count, "lang string, source string, shard bigint, slot bigint, n bigint")


def recount(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """How often each group has each hashed term: ``lang``, ``source``, ``shard``, ``slot``, ``n``.

    Hashes that are too large for one broadcast take several passes over the texts."""
    passes = (hashes.agg(F.sum(F.length("hash"))).first()[0] or 0) // BROADCAST_BYTES + 1
    parts = []
    for i in range(passes):
        chosen = hashes.filter(F.pmod(F.xxhash64("lang", "shard"), F.lit(passes)) == i)
        shared = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in chosen.select("lang", "shard", "shards", "hash").collect()])
        counts = _count_slots(docs, shared).groupBy("lang", "source", "shard", "slot").agg(F.sum("n").alias("n"))
        parts.append(checkpointed(counts))
        shared.unpersist()
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def _shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * counts / total), by long division, as the product may not fit 64 bits."""
    out, left = np.zeros_like(counts), counts
    for _ in range(3):
        digits, left = np.divmod(left * 1000, total)
        out = out * 1000 + digits
    return out + 1


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


COMPARED = "lang string, source string, part string, item string, value bigint"


def _compare(counts: pa.Table, shard: pa.Table) -> pa.Table:
    """Differences over one shard: between every two sources of its language, and between a source and
    the language for the terms it has more of."""
    lang, hashed, terms, sources = (shard.column(c)[0].as_py() for c in ("lang", "hash", "terms", "sources"))
    keys = pickle.loads(hashed).keys if hashed else []
    names = [s["source"] for s in sources]
    place = {name: i for i, name in enumerate(names)}
    n = np.zeros((len(names), len(keys)), dtype=np.int64)
    n[[place[s] for s in counts.column("source").to_pylist()], counts.column("slot").to_numpy()] = counts.column("n").to_numpy()
    totals = np.array([s["n"] for s in sources], dtype=np.int64)
    # With no terms, nothing is shared out.
    p = _shares(n + 2, np.maximum(totals + 2 * terms, 1)[:, None])
    q = _shares(n.sum(axis=0) + 2, np.maximum(totals.sum() + 2 * terms, 1))
    rows = []
    for i, name in enumerate(names):
        sums = _difference(p[i], p).sum(axis=1).tolist()
        rows += [(lang, name, "pair", other, value) for j, (other, value) in enumerate(zip(names, sums)) if j != i]
        more = np.flatnonzero((n[i] > 0) & (p[i] > q))
        values = _difference(p[i][more], q[more]).tolist()
        top = sorted((-value, keys[k]) for value, k in zip(values, more.tolist()))[:TOP_TERMS]
        rows += [(lang, name, "term", term.decode(), -value) for value, term in top]
    kinds = [pa.string()] * 4 + [pa.int64()]
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], ["lang", "source", "part", "item", "value"])


def source_differences(docs: DataFrame) -> DataFrame:
    """Per group of ``lang`` and ``source``: how much it differs from each other source (``part`` pair)
    and by which terms it differs most from the language (``part`` term), with ``value`` and ``rank``."""
    hashes = checkpointed(hash_terms(frequent_terms(docs)))
    counts = recount(docs, hashes)
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = _groups(docs).select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
    slots = counts.groupBy("lang").agg(F.count_distinct("shard", "slot").alias("terms"))
    langs = groups.groupBy("lang").agg(F.collect_list(F.struct("source", F.coalesce("n", F.lit(0)).alias("n"))).alias("sources"))
    langs = langs.join(slots, "lang", "left").withColumn("terms", F.coalesce("terms", F.lit(0)))
    shards = langs.join(hashes, "lang", "left").withColumn("shard", F.coalesce("shard", F.lit(0)))
    compared = counts.groupBy("lang", "shard").cogroup(shards.groupBy("lang", "shard")).applyInArrow(_compare, COMPARED)
    compared = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    compared = compared.withColumn("rank", F.row_number().over(ranked))
    return compared.filter((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the documents' sources differ in vocabulary."""
    return source_differences(read_table(spark, data_dir, "documents"))
