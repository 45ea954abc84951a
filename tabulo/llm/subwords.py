"""Encoding many texts with a BPE tokenizer.

A corpus repeats its words, and splitting a word into tokens takes far longer than finding it in
a dictionary. ``PieceEncoder`` therefore cuts texts at places where no token can span, encodes
every different piece once, and joins the results. The ids are those of encoding the whole text.

The cuts hold for tokenizers that split at white space and between letters and punctuation
before merging (byte-level and word-end BPE files do). Texts with special tokens' marks or
unusual white space are encoded whole.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Letters that composing or lower-casing never joins with a neighbour.
LETTER = r"a-zA-ZÀ-ÖØ-öø-ɏ"
SPACE = r" \t\n\r\f\v"
WORD = re.compile(
    rf""" ?[{LETTER}]+(?=[{SPACE}.,;:!?'"()\-]|\Z)"""  # a word, cut off before punctuation
    rf"""|[{SPACE}]+(?![^{SPACE}])"""  # white space before more of it or the end
    rf"""| ?[^{SPACE}]+|[{SPACE}]+"""
)
# White space that WORD doesn't cut at.
OTHER_SPACE = re.compile(f"[{''.join(map(chr, (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))}]")
# Words whose letters stay letters of one word when composed and lower-cased.
PLAIN = re.compile(f" ?[{LETTER.replace('À-ÖØ-öø-ɏ', 'À-ÖØ-öø-įı-ɏ')}]+")
# Where a letter ends a word before punctuation. What follows such a cut has NO_SPACE before it.
WORD_END = f"([{PLAIN.pattern[3:-2]}])([.,;:!?)\"])"
NO_SPACE = "\0"
BETWEEN_WORDS = re.compile("(?<=[a-zA-Z]) (?=[a-zA-Z])")
# Different pieces, and different words in them, that a Python worker remembers: about 200 bytes each.
PIECE_MEMORY, WORD_MEMORY = 200_000, 60_000
# Characters of text cut into pieces at a time.
BATCH_CHARS = 2_000_000


def byte_letters() -> list[str]:
    """The character that stands for each byte: itself if visible, else the next one from 256."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b if b in visible else 256 + hidden.index(b)) for b in range(256)]


def plain_symbols(tokenizer: Tokenizer) -> Callable[[str], str | None]:
    """What a tokenizer's model gets to see of a word of letters, with or without a space before it;
    None for any other text. Spares such words the library's steps before merging."""
    shown = " Ab" if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str(" Ab")
    shown = tokenizer.pre_tokenizer.pre_tokenize_str(shown)[0][0]
    space, lower = shown[:-2], shown.endswith("ab")
    letters = dict(enumerate(byte_letters()))

    def symbols(text: str) -> str | None:
        if not PLAIN.fullmatch(text):
            return None
        word = text.lower() if lower else text
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(letters)
        return space + word[1:] if text[0] == " " else word

    return symbols


class Memory:
    """The ids of about `size` texts at most. When it is full, those not asked for lately are forgotten."""

    def __init__(self, size: int):
        self.half = size // 2
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def age(self) -> None:
        if len(self.recent) > self.half:
            self.recent, self.older = {}, self.recent

    def missing(self, texts: set[str]) -> list[str]:
        """Those of `texts` that aren't remembered; the others are in ``recent`` until it ages."""
        found = texts & self.older.keys()
        self.recent.update((t, self.older.pop(t)) for t in found)
        return list(texts - found)


class PieceEncoder:
    """Encodes texts to token ids, each id as an unsigned 32-bit little-endian integer.

    `ask` encodes a list of texts; it is asked once for each different word that is remembered."""

    def __init__(self, ask: Callable[[list[str]], list[bytes]]):
        self.ask = ask
        self.words = Memory(WORD_MEMORY)
        # Text between two spaces, as encoded with the space before it, and what punctuation begins.
        self.pieces = Memory(PIECE_MEMORY)

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of every text, in order."""
        batch: list[str] = []
        size = 0
        for text in texts:
            if len(text) > 2 * BATCH_CHARS:
                yield from self._encode(batch)
                batch, size = [], 0
                yield b"".join(ids for part in long_text_parts(text) for ids in self._encode([part]))
                continue
            batch.append(text)
            size += len(text)
            if size >= BATCH_CHARS:
                yield from self._encode(batch)
                batch, size = [], 0
        yield from self._encode(batch)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        whole = [t for t in texts if "<|" in t or not t.isascii() and OTHER_SPACE.search(t)]
        found = dict(zip(whole, self.ask(whole)))
        # What begins a text, or has several spaces before it, is looked up word by word.
        firsts, rests = [], []
        for text in texts:
            first, space, rest = ("", "", "") if text in found else (text, "", "") if "  " in text or NO_SPACE in text else text.partition(" ")
            firsts.append(first)
            rests.append(rest if space else None)
        cut = pc.replace_substring_regex(pa.array(rests, pa.string()), WORD_END, rf"\1 {NO_SPACE}\2")
        cut = pc.split_pattern(cut, " ")
        pieces = cut.flatten().dictionary_encode()
        different = _joined(pieces.dictionary).split(" ") if len(pieces) else []
        self.pieces.age()
        recent = self.pieces.recent
        fresh = self.pieces.missing({p for p in different if p not in recent})
        words = [p for p in fresh if PLAIN.fullmatch(p)]
        recent.update(zip(words, self.ask([" " + p for p in words])))
        others = [p for p in fresh if p not in recent]
        known = self._by_word([p[1:] if p[:1] == NO_SPACE else " " + p for p in others] + firsts)
        recent.update(zip(others, known))
        ids = pa.array([*map(recent.__getitem__, different)], pa.large_binary()).take(pieces.indices)
        _, ends, data = ids.buffers()
        data = memoryview(data or b"")
        # Where each text's pieces end, and so its ids.
        ends = np.frombuffer(ends, np.int64, len(ids) + 1) if len(ids) else np.zeros(1, np.int64)
        ends = ends[np.cumsum(pc.fill_null(pc.list_value_length(cut), 0).to_numpy())].tolist()
        for text, first, start, end in zip(texts, known[len(others) :], [0, *ends], ends):
            yield found[text] if text in found else first + data[start:end]

    def _by_word(self, texts: list[str]) -> list[bytes]:
        self.words.age()
        words = [WORD.findall(t) for t in texts]
        recent = self.words.recent
        fresh = self.words.missing(set().union(*words).difference(recent))
        recent.update(zip(fresh, self.ask(fresh)))
        return [b"".join(map(recent.__getitem__, w)) for w in words]


def _joined(texts: pa.StringArray) -> str:
    """`texts` with spaces between them."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), " ")[0].as_py()


def long_text_parts(text: str) -> Iterator[str]:
    """`text` cut before spaces between two letters into parts of about BATCH_CHARS, so that a long text takes
    little more memory than its ids. Text without such spaces stays whole."""
    start = 0
    while cut := BETWEEN_WORDS.search(text, start + BATCH_CHARS):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def library_encoder(tokenizer_json: str) -> PieceEncoder:
    """An encoder that asks the tokenizers library."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()

    symbols, tokenize = plain_symbols(tokenizer), tokenizer.model.tokenize

    def ask(texts: list[str]) -> list[bytes]:
        words = [*map(symbols, texts)]
        others = iter(tokenizer.encode_batch_fast([t for t, w in zip(texts, words) if w is None], add_special_tokens=False))
        return [array("I", next(others).ids if w is None else [t.id for t in tokenize(w)]).tobytes() for w in words]

    return PieceEncoder(ask)


_encoders: dict[str, PieceEncoder] = {}


def word_encoder(tokenizer_json: str) -> PieceEncoder:
    """This Python worker's encoder for a tokenizer, with what it remembers from earlier tasks."""
    key = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = library_encoder(tokenizer_json)
    return _encoders[key]


def tokenizer_file(spark: SparkSession, name: str, folder: str | None = None) -> Broadcast:
    """A tokenizer file's content as a broadcast variable (a few MB), so that executors need
    not hold the file. `folder` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())
