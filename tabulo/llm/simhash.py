"""Near-duplicate documents by SimHash fingerprints in BK-trees.

A fingerprint has a bit for each of 64 positions, set if more than half of the text's word
shingles have it in their hash. Texts with few differing bits are near-duplicates.

Fingerprints within ``MAX_BITS`` of each other agree in at least two of six bit blocks. Each
distinct fingerprint therefore goes to 15 shards, one for each pair of blocks, and only shards
are searched. A shard is a BK-tree: a node's children are keyed by their Hamming distance to it,
and a search follows only keys within ``MAX_BITS`` of the query's distance. A shard above
``SHARD_ROWS`` is dealt into parts, and each pair of parts makes a tree of its own, so that no
task holds a shard of any size and none of its links is lost.

Trees return links that connect what is near, not all near pairs; connected components then
group the documents.

Defined cases: a text of fewer than four words is one shingle; a text without words (null, empty
or white space) has fingerprint zero and is linked like any other. Equal texts share a
fingerprint and so a group. An empty table has no groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.llm.common import checkpointed, limit_batches, read_table
from tabulo.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Six blocks of the 64 bits, as (first bit, bits).
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
SHARD_ROWS = 2000
# Rows of whole shards searched at a time.
FOREST_ROWS = 50_000
# Shingles summed at a time: as many as a byte can count, times a block.
LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None) -> int:
    """SimHash of a text's word shingles, A-Z lower-cased, repeats included."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(SHINGLE_WORDS, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype=np.uint64)
    counts = np.zeros(64, dtype=np.int64)
    padded = np.zeros(-(-len(hashes) // 255) * 255, dtype=np.uint64)
    padded[: len(hashes)] = hashes
    for shift in range(8):
        lanes = (padded >> np.uint64(shift) & LANES).reshape(-1, 255).sum(axis=1, dtype=np.uint64)
        counts[shift::8] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0)
    return int(sum(1 << i for i in np.flatnonzero(2 * counts > len(hashes)).tolist()))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint``, as a signed 64-bit number."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py()) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    limit_batches(docs.sparkSession)
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(compute, "doc_id bigint, fingerprint bigint")


class BkForest:
    """BK-trees over runs of equal `shards`; each run's first fingerprint is a root.

    All trees are built and searched together, a level at a time."""

    def __init__(self, shards: np.ndarray, prints: np.ndarray):
        first = np.flatnonzero(np.concatenate([[True], shards[1:] != shards[:-1]]))
        self.prints = prints
        self.roots = np.repeat(first, np.diff(np.concatenate([first, [len(shards)]])))
        self.children = np.full(len(shards) * 65, -1, dtype=np.int64)
        rows = np.setdiff1d(np.arange(len(shards)), first)
        at = self.roots[rows]
        while len(rows):
            edge = at * 65 + np.bitwise_count(prints[rows] ^ prints[at])
            free, taker = np.unique(edge, return_index=True)
            open_ = self.children[free] < 0
            self.children[free[open_]] = rows[taker[open_]]
            at = self.children[edge]
            rows, at = rows[at != rows], at[at != rows]

    def links(self, radius: int) -> np.ndarray:
        """For every fingerprint, the first one it is connected to by steps of at most `radius`."""
        label = np.arange(len(self.prints))
        query, node = label, self.roots
        pairs = []
        while len(query):
            # A child comes after its parent, so each pair is met from its later member.
            query, node = query[node < query], node[node < query]
            distance = np.bitwise_count(self.prints[query] ^ self.prints[node]).astype(np.int64)
            near = distance <= radius
            pairs.append((query[near], node[near]))
            nodes = []
            for step in range(-radius, radius + 1):
                edge = distance + step
                found = self.children[node * 65 + np.clip(edge, 0, 64)]
                found[(edge < 1) | (edge > 64)] = -1
                nodes.append(found)
            nodes = np.stack(nodes)
            query, node = np.broadcast_to(query, nodes.shape)[nodes >= 0], nodes[nodes >= 0]
        later, earlier = (np.concatenate(c) for c in zip(*pairs))
        while True:
            least = label.copy()
            np.minimum.at(least, later, label[earlier])
            np.minimum.at(least, earlier, label[later])
            least = least[least]
            if (least == label).all():
                return label
            label = least


def _shards(prints: DataFrame) -> DataFrame:
    """`prints` (``fingerprint``, ``node``) once for each pair of blocks, with a ``shard`` number;
    large shards in parts."""
    value = F.col("fingerprint")
    keys = []
    for i, pair in enumerate(combinations(BLOCKS, 2)):
        key = F.lit(i)
        for first, bits in pair:
            key = F.shiftleft(key.cast("long"), bits).bitwiseOR(F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << bits) - 1)))
        keys.append(key)
    spread = prints.select("fingerprint", "node", F.explode(F.array(*keys)).alias("shard"))
    sizes = spread.groupBy("shard").count().filter(F.col("count") > SHARD_ROWS)
    large = sizes.select("shard", F.ceil(F.col("count") / SHARD_ROWS).cast("int").alias("parts"))
    dealt = spread.join(checkpointed(large), "shard", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = dealt.select("fingerprint", "node", "shard", own.alias("own"), other.alias("other"))
    return dealt.select("fingerprint", "node", "shard", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))


def near_links(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Pairs of nodes that connect all `prints` within `radius` bits of each other."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: np.ndarray) -> pa.RecordBatch:
            label = BkForest(rows[0], rows[1].view(np.uint64)).links(radius)
            linked = np.flatnonzero(label != np.arange(len(label)))
            return pa.RecordBatch.from_arrays([pa.array(rows[2][linked]), pa.array(rows[2][label[linked]])], ["a", "b"])

        held, number, last = np.zeros((3, 0), np.int64), 0, None
        for batch in batches:
            shard, a, b, prints, nodes = (batch.column(c).to_numpy() for c in ("shard", "a", "b", "fingerprint", "node"))
            if not len(shard):
                continue
            # Shards numbered in the order they come, as they span batches.
            here = np.stack([shard, a, b])
            new = np.concatenate([[last is None or (here[:, 0] != last).any()], (here[:, 1:] != here[:, :-1]).any(axis=0)])
            numbers = number + np.cumsum(new)
            number, last = int(numbers[-1]), here[:, -1]
            held = np.concatenate([held, np.stack([numbers, prints, nodes])], axis=1)
            whole = int(np.searchsorted(held[0], number))
            if whole >= FOREST_ROWS:
                yield links(held[:, :whole])
                held = held[:, whole:]
        if held.shape[1]:
            yield links(held)

    shards = _shards(prints).repartition("shard", "a", "b").sortWithinPartitions("shard", "a", "b", "fingerprint")
    return shards.mapInArrow(search, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest id
    among the documents it is linked to, directly or through others."""
    prints = checkpointed(fingerprints(docs))
    nodes = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    components = connected_components(near_links(nodes))
    groups = nodes.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    # Stored first, so that adaptive execution can split a fingerprint that very many rows have.
    found = prints.join(checkpointed(groups), "fingerprint", "left")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """`docs` with the document of the smallest id of each group, all columns unchanged."""
    dropped = near_duplicate_groups(docs).filter("doc_id != component_id").select(F.col("doc_id").alias("dropped_id"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id")
    return rows.join(dropped, F.col("doc_id") == F.col("dropped_id"), "left_anti").select("row.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by near-duplicate texts."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
