"""Training texts from the event logs of chats.

A log says how each message came about: it is started, streamed piece by piece, edited, or written
anew. Logs are dealt out by conversation, sorted, and folded into final messages as they stream by;
these are rendered with a template, with spans for the texts that a model should learn to write.

Events have ``conv_id``, ``turn``, ``message`` (orders messages of the same turn), ``seq`` (orders a
message's events), ``kind``, ``role`` and ``text``. Kinds are

* ``start``: a message by ``role`` begins;
* ``delta``: ``text`` is added to it;
* ``edit``: ``text`` replaces what it says so far;
* ``regenerate``: what it says so far is dropped.

Long conversations are rendered in parts of about PART_CHARS characters, so a task holds no more than
that and one message, however long a conversation is.

Defined cases: null texts and roles are empty; events before a message's start, and kinds not listed,
are ignored; messages without text are rendered as such; a null ``conv_id`` is a conversation of its
own, and a null ``turn`` comes first. An empty log gives no rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_CHARS = 1_000_000


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around roles and texts. These and the `reserved` strings, which tokenizers may give a
    meaning, get a backslash behind their first character wherever a role or text holds them."""

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    # Whose texts are learned.
    learned: str = "assistant"

    @cached_property
    def _control(self) -> re.Pattern:
        strings = (self.turn, self.text, self.end, *self.reserved)
        return re.compile("|".join(rf"(?<={re.escape(s[0])})\\*(?={re.escape(s[1:])})" for s in strings))

    @cached_property
    def _first(self) -> set[str]:
        return {s[0] for s in (self.turn, self.text, self.end, *self.reserved)}

    def _plain(self, text: str) -> bool:
        """Whether a text can't hold any of the strings, which is quick to tell of most."""
        return not any(c in text for c in self._first)

    def escape(self, text: str) -> str:
        return text if self._plain(text) else self._control.sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return text if self._plain(text) else self._control.sub(lambda m: m[0][1:], text)

    def render(self, role: str, text: str) -> tuple[str, int, int]:
        """A turn, and where its text begins and ends."""
        head, text = self.turn + self.escape(role) + self.text, self.escape(text)
        return head + text + self.end, len(head), len(head) + len(text)

    def parse(self, rendered: str) -> Iterator[tuple[str, str]]:
        """Role and text of every turn in a rendered text."""
        for turn in rendered.split(self.end)[:-1]:
            role, text = turn.removeprefix(self.turn).split(self.text)
            yield self.unescape(role), self.unescape(text)


def _messages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, str, str]]:
    """Conversation, role and final text of every message in a sorted log."""
    message, role, parts = None, "", []
    for batch in batches:
        for event in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "message", "kind", "role", "text"))):
            kind, text = event[3], event[5] or ""
            if kind == "start":
                if message:
                    yield message[0], role, "".join(parts)
                message, role, parts = event[:3], event[4] or "", []
            elif message == event[:3]:
                if kind in ("edit", "regenerate"):
                    parts.clear()
                if kind in ("edit", "delta"):
                    parts.append(text)
    if message:
        yield message[0], role, "".join(parts)


FORMATTED = "conv_id bigint, part int, text string, learned array<struct<first: bigint, last: bigint>>"


def format_conversations(events: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Conversations as rendered texts: ``conv_id``, ``part``, ``text``, and ``learned``, the spans of
    `text` to learn from. Parts of a conversation follow each other in one partition."""

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()), ("learned", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))])
        rows, held = [], 0
        conversation, part, turns, size, learned = None, -1, [], 0, []

        def close() -> None:
            if part >= 0:
                rows.append({"conv_id": conversation, "part": part, "text": "".join(turns), "learned": learned})

        for conv_id, role, text in _messages(batches):
            if part < 0 or conv_id != conversation or size >= PART_CHARS:
                close()
                held += size
                part = part + 1 if part >= 0 and conv_id == conversation else 0
                conversation, turns, size, learned = conv_id, [], 0, []
                if held >= PART_CHARS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            turn, first, last = template.render(role, text)
            if role == template.learned:
                learned.append({"first": size + first, "last": size + last})
            turns.append(turn)
            size += len(turn)
        close()
        yield pa.RecordBatch.from_pylist(rows, schema)

    order = ["conv_id", "turn", "message", "seq"]
    log = events.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "message", "seq", "kind", "role", "text")
    return log.repartition("conv_id").sortWithinPartitions(*order).drop("seq").mapInArrow(render, FORMATTED)


def conversation_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What can be read back from the result of `format_conversations`, per ``conv_id``: ``n_turns`` and
    ``turns_sha256`` (role and text of each turn, with a line end after either), ``loss_chars`` and
    ``loss_sha256`` of the learned texts, and ``formatted_chars``."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_ = None
        for batch in batches:
            rows = []
            for conv_id, part, text, learned in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "part", "text", "learned"))):
                if part == 0:
                    if open_:
                        rows.append(open_)
                    open_ = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in template.parse(text):
                    open_[1] += 1
                    open_[2].update(f"{role}\n{said}\n".encode())
                for span in learned:
                    said = template.unescape(text[span["first"] : span["last"]])
                    open_[3] += len(said)
                    open_[4].update(said.encode())
                open_[5] += len(text)
            yield finished(rows)
        yield finished([open_] if open_ else [])

    def finished(rows: list[list]) -> pa.RecordBatch:
        rows = [[v.hexdigest() if hasattr(v, "hexdigest") else v for v in r] for r in rows]
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    return formatted.mapInArrow(digest, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
