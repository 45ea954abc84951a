"""Byte-pair encoding as a streaming transducer, and decoding as a state machine.

Merging is defined over a whole word, but what follows a place can change tokens only within a
bounded distance before it. ``Merges.lookahead`` computes that distance from the merge list. A
word that doesn't end is therefore encoded through a window: tokens that end further than the
lookahead before the window's end are final and leave it, so memory doesn't grow with the text.

Why the distance is bounded: merges apply in order of rank. Let two texts share a beginning and
differ after it. At each rank, the place up to which their tokens agree moves left only when a
merge (u, v) happens across it in one text alone, and then by the length of u. The next such
merge has a higher rank and a right part that begins with u. The longest chain of merges linked
this way bounds the total.

Words shorter than the lookahead need no window; different ones are merged many at a time.

Decoding feeds tokens one at a time into a state machine that holds at most the bytes of one
unfinished character.

Defined cases: a null text is empty and has no tokens; special tokens in a text are recognised
as the tokenizers library does; bytes that form no character decode to the replacement mark.
Rows are encoded one by one, so repeated rows and empty tables need no care.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import json
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tabulo.llm.common import read_table
from tabulo.llm.subwords import PieceEncoder, byte_letters, plain_symbols, tokenizer_file

# How byte-level tokenizers of the library cut a text when their file names no pattern.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Merges:
    """A merge list in order of rank, with the mark that ends a word's last symbol."""

    def __init__(self, pairs: Iterable[tuple[str, str]], end: str = ""):
        self.rank = {pair: i for i, pair in enumerate(pairs)}
        self.end = end
        self.lookahead = self._lookahead()
        longest = max((len(u) + len(v) for u, v in self.rank), default=1)
        self.window = 2 * self.lookahead + longest + 1024

    def _lookahead(self) -> int:
        """How far before the end of a text its tokens depend on what follows."""
        # By left part: the longest chain that ends with a merge of it.
        reach: dict[str, int] = {}
        for left, right in self.rank:
            before = max(reach.get(right[:n], 0) for n in range(1, len(right) + 1))
            reach[left] = max(reach.get(left, 0), before + len(left))
        return max(reach.values(), default=0)

    def merge(self, symbols: list[str]) -> list[str]:
        """Apply all merges, those of the lowest rank first and from left to right."""
        size, rank = len(symbols), self.rank
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        waiting = [(r, i, symbols[i], symbols[i + 1]) for i in range(size - 1) if (r := rank.get((symbols[i], symbols[i + 1]))) is not None]
        heapq.heapify(waiting)
        while waiting:
            _, i, left, right = heapq.heappop(waiting)
            j = after[i]
            if symbols[i] != left or j == size or symbols[j] != right:
                continue
            symbols[i], symbols[j] = left + right, ""
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (r := rank.get((symbols[i], symbols[k]))) is not None:
                    heapq.heappush(waiting, (r, i, symbols[i], symbols[k]))
            h = before[i]
            if h >= 0 and (r := rank.get((symbols[h], symbols[i]))) is not None:
                heapq.heappush(waiting, (r, h, symbols[h], symbols[i]))
        return [s for s in symbols if s]

    def tokens(self, word: str) -> Iterator[str]:
        """The word's tokens, from a window that moves on as they become final."""
        at = 0
        while len(word) - at > self.window:
            final = at + self.window - self.lookahead
            for token in self.merge(list(word[at : at + self.window])):
                if at + len(token) > final:
                    break
                yield token
                at += len(token)
        symbols = list(word[at:])
        if symbols:
            symbols[-1] += self.end
        yield from self.merge(symbols)


class WordMerger:
    """Applies merges to many short words at a time, one merge in each per turn."""

    def __init__(self, merges: Merges, ids: dict[str, int]):
        self.ids, self.end, self.size = ids, merges.end, max(ids.values()) + 1
        rows = [(ids[u] * self.size + ids[v], rank, ids[u + v]) for (u, v), rank in merges.rank.items() if u + v in ids]
        rows = np.array(sorted(rows), dtype=np.int64).reshape(-1, 3)
        self.pairs, self.ranks, self.merged = np.append(rows[:, 0], -1), np.append(rows[:, 1], len(rows)), np.append(rows[:, 2], -1)

    def merge(self, words: list[str]) -> list[bytes]:
        """Token ids of each word, as unsigned 32-bit integers."""
        first = np.cumsum([0, *map(len, words)])
        find = self.ids.__getitem__
        ids = np.fromiter(chain.from_iterable([*map(find, w[:-1]), find(w[-1] + self.end)] for w in words), np.int64, first[-1])
        word = np.repeat(np.arange(len(words)), np.diff(first))
        done_ids, done_words = [], []
        while len(ids):
            pair = np.where(word[1:] == word[:-1], ids[:-1] * self.size + ids[1:], -2)
            at = np.searchsorted(self.pairs[:-1], pair)
            at[self.pairs[at] != pair] = len(self.pairs) - 1
            rank = np.append(self.ranks[at], len(self.pairs))
            start = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            counts = np.diff(np.append(start, len(word)))
            least = np.repeat(np.minimum.reduceat(rank, start), counts)
            open_ = least < self.ranks[-1]
            done_ids.append(ids[~open_])
            done_words.append(word[~open_])
            # The leftmost pair of the lowest rank in each word.
            chosen = np.flatnonzero(open_ & (rank == least))
            chosen = chosen[np.concatenate([[True], word[chosen[1:]] != word[chosen[:-1]]])[: len(chosen)]]
            ids[chosen] = self.merged[at[chosen]]
            open_[chosen + 1] = False
            ids, word = ids[open_], word[open_]
        ids, word = (np.concatenate([np.zeros(0, np.int64), *c]) for c in (done_ids, done_words))
        order = np.argsort(word, kind="stable")
        ends = np.cumsum(np.bincount(word, minlength=len(words)))
        flat = ids[order].astype("<u4").tobytes()
        return [flat[4 * a : 4 * b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


class StreamingBpe:
    """Encoder and decoder for a BPE tokenizer file of the tokenizers library.

    Reads the file's normalisers (NFC, Replace, Lowercase), its splitting pattern, merges,
    special tokens and byte-level decoder."""

    def __init__(self, tokenizer_json: str):
        file = json.loads(tokenizer_json)
        model = file["model"]
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self.merges = Merges(pairs, model.get("end_of_word_suffix") or "")
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.ids = model["vocab"] | self.special
        self.texts = {i: t for t, i in self.ids.items()}
        steps = file["normalizer"] or {}
        self.normalizers = steps.get("normalizers", [steps] if steps else [])
        self.replaced = {s["pattern"]["Regex"]: regex.compile(s["pattern"]["Regex"]) for s in self.normalizers if s["type"] == "Replace"}
        cutters = file["pre_tokenizer"].get("pretokenizers", [file["pre_tokenizer"]])
        patterns = [c["pattern"]["Regex"] for c in cutters if c["type"] == "Split"]
        self.pattern = regex.compile(patterns[0] if patterns else BYTE_LEVEL)
        self.marks = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.byte_level = (file["decoder"] or {}).get("type") == "ByteLevel"
        self.letters = byte_letters()
        self.bytes = {c: b for b, c in enumerate(self.letters)}
        self.names = {i: str(i) for i in self.texts}
        self.symbols = plain_symbols(Tokenizer.from_str(tokenizer_json))
        self.merger = WordMerger(self.merges, self.ids)
        self.remembered = PieceEncoder(self._ask)

    def _normalised(self, text: str) -> str:
        for step in self.normalizers:
            if step["type"] == "NFC":
                text = unicodedata.normalize("NFC", text)
            elif step["type"] == "Replace":
                text = self.replaced[step["pattern"]["Regex"]].sub(step["content"], text)
            elif step["type"] == "Lowercase":
                # Letter by letter where a letter's place in its word could matter.
                text = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
            else:
                raise ValueError(f"unknown normaliser {step['type']}")
        return text

    def _stream(self, text: str) -> Iterator[int]:
        """Ids of a text without special tokens."""
        for word in self.pattern.finditer(self._normalised(text)):
            for token in self.merges.tokens("".join([self.letters[b] for b in word.group().encode()])):
                yield self.ids[token]

    def _ask(self, texts: list[str]) -> list[bytes]:
        """Ids of texts: plain words merged together, all others streamed one by one."""
        words = [*map(self.symbols, texts)]
        short = [w is not None and len(w) < self.merges.lookahead for w in words]
        merged = iter(self.merger.merge([w for w, s in zip(words, short) if s]))
        return [next(merged) if s else array("I", self.stream(t)).tobytes() for t, s in zip(texts, short)]

    def stream(self, text: str) -> Iterator[int]:
        """Ids of a text, each as soon as it is final."""
        at = 0
        for mark in self.marks.finditer(text):
            yield from self._stream(text[at : mark.start()])
            yield self.special[mark.group()]
            at = mark.end()
        yield from self._stream(text[at:])

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """Ids of every text. Words met before are looked up."""
        for ids in self.remembered.encode(texts):
            yield memoryview(ids).cast("I").tolist()

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """The text of `ids` in parts. Without a byte-level decoder, tokens are set apart by
        spaces, as the library does."""
        if not self.byte_level:
            yield " ".join(map(self.texts.__getitem__, ids))
            return
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for token in map(self.texts.__getitem__, ids):
            yield state.decode(bytes(map(self.bytes.__getitem__, token)))
        yield state.decode(b"", final=True)


_streams: dict[str, StreamingBpe] = {}


def streaming_bpe(tokenizer_json: str) -> StreamingBpe:
    """This Python worker's transducer for a tokenizer."""
    key = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    if key not in _streams:
        _streams[key] = StreamingBpe(tokenizer_json)
    return _streams[key]


def encode_documents(docs: DataFrame, tokenizer) -> DataFrame:
    """``doc_id`` and token ``ids`` of every document. `tokenizer` is a broadcast file."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = streaming_bpe(tokenizer.value)
        for batch in batches:
            ids = pa.array([*encoder.encode([t or "" for t in batch.column("text").to_pylist()])], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(encode, "doc_id bigint, ids array<int>")


def round_trip_digests(docs: DataFrame, tokenizer) -> DataFrame:
    """Encode and decode every document: ``doc_id``, ``n_tokens``, and SHA-256 of the ids as text
    and of the decoded text."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = streaming_bpe(tokenizer.value)
        for batch in batches:
            rows = []
            for ids in bpe.encode([t or "" for t in batch.column("text").to_pylist()]):
                decoded = "".join(bpe.decode(ids))
                listed = " ".join(map(bpe.names.__getitem__, ids))
                rows.append((len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (listed, decoded))))
            columns = [pa.array(c) for c in zip(*rows)] if rows else [pa.array([], t) for t in (pa.int64(), pa.string(), pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
    return rows.mapInArrow(digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents with the word-end tokenizer."""
    return round_trip_digests(read_table(spark, data_dir, "documents"), tokenizer_file(spark, "word_bpe_49k.json"))
