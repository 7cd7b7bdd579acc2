"""Conversations as one training text each, with the stretches that count for the loss.

Every turn is written between marks that name its role. Marks inside roles and texts are
escaped by a backslash after their first character, and those already escaped by one more,
so that reading a text back gives exactly what went in.

Texts are assembled by column: the lengths of all segments of a batch (mark, text, mark,
...) give their places in the output by a cumulative sum, and one scatter per kind of
segment copies their bytes into a single buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropledger.llm.batches import as_binary, chunks, offsets_and_bytes, ragged

PART_BYTES = 16 << 20


@dataclass(frozen=True)
class ChatTemplate:
    """Marks before and after the text of each role.

    Other roles are written out between the first two ``named`` marks and closed by the
    third. A mark may hold its first character only once and no space, and a space stands
    between it and a text, so that no mark arises where a text and a mark meet.
    """

    roles: dict[str, tuple[str, str]] = field(default_factory=lambda: {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")})
    named: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")

    @property
    def marks(self) -> list[str]:
        return [*(m for pair in self.roles.values() for m in pair), *self.named]

    @property
    def escapable(self) -> str:
        """A pattern for marks, escaped any number of times: first character, backslashes, rest."""
        firsts = sorted({m[0] for m in self.marks})
        rests = sorted({m[1:] for m in self.marks}, key=lambda r: (-len(r), r))
        return f"([{re.escape(''.join(firsts))}])(\\\\*)({'|'.join(map(re.escape, rests))})"

    def escape(self, texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(texts, self.escapable, r"\1\\\2\3")

    def unescape(self, text: str) -> str:
        return re.sub(self.escapable, lambda m: m[1] + m[2][1:] + m[3], text)

    def around(self, role: str) -> tuple[bytes, bytes]:
        """What stands before and after the text of a turn."""
        if role in self.roles:
            first, last = self.roles[role]
            return f"{first} ".encode(), f" {last}".encode()
        name = self.escape(pa.array([role]))[0].as_py()
        return f"{self.named[0]} {name} {self.named[1]} ".encode(), f" {self.named[2]}".encode()

    def turns(self, text: str) -> Iterator[tuple[str, str]]:
        """Roles and texts of a formatted text, or of a part of one."""
        role_of = {first: role for role, (first, _) in self.roles.items()}
        mark = re.compile("|".join(map(re.escape, self.marks)))
        at = 0
        while at < len(text):
            opening = mark.match(text, at)
            last = mark.search(text, opening.end())
            inside = self.unescape(text[opening.end() + 1 : last.start() - 1])
            if opening[0] == self.named[0]:
                end = mark.search(text, last.end())
                yield inside, self.unescape(text[last.end() + 1 : end.start() - 1])
                last = end
            else:
                yield role_of[opening[0]], inside
            at = last.end()


def scatter(out: np.ndarray, places: np.ndarray, source: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
    """Copy segments of ``source`` to their places in ``out``."""
    out[ragged(places, lengths)] = source[ragged(starts, lengths)]


def assemble(roles: pa.Array, texts: pa.Array, template: ChatTemplate, learned: str) -> tuple[pa.Buffer, np.ndarray, np.ndarray]:
    """The bytes of all turns in a row, the byte where each turn ends, and the places of learned texts.

    Places are start and length in code points, counted from the first turn, one row per
    turn; the length is -1 for texts of other roles than ``learned``.
    """
    kinds = roles.dictionary_encode()
    kind, names = np.asarray(kinds.indices), kinds.dictionary.to_pylist()
    around = [template.around(role) for role in names]
    joined = np.frombuffer(b"".join(a + b for a, b in around), np.uint8)
    sizes = np.array([(len(a), len(b)) for a, b in around])
    at = (np.cumsum(sizes.sum(1)) - sizes.sum(1))[kind]
    offsets, data = offsets_and_bytes(as_binary(template.escape(texts)))

    before, after = sizes[kind].T
    lengths = np.diff(offsets)
    ends = np.cumsum(before + lengths + after)
    starts = ends - after - lengths
    buffer = pa.allocate_buffer(int(ends[-1]))
    out = np.frombuffer(buffer, np.uint8)
    scatter(out, starts - before, joined, at, before)
    scatter(out, starts, data, offsets[:-1], lengths)
    scatter(out, starts + lengths, joined, at + before, after)

    points = np.append(0, np.cumsum((out & 0xC0) != 0x80, dtype=np.int32))
    counted = np.array([role == learned for role in names])[kind]
    return buffer, ends, np.column_stack([points[starts], np.where(counted, points[starts + lengths] - points[starts], -1), points[starts - before]])


def format_chats(turns: DataFrame, template: ChatTemplate | None = None, learned: str = "assistant", conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One text per conversation, its turns in order.

    Returns ``conversation``, ``part``, ``formatted``, ``n_turns`` and ``loss``, the start
    and length in code points of every text of the role ``learned``. A conversation of
    more than PART_BYTES comes in parts of whole turns, numbered from 0, which follow each
    other in the result; every other one is a single part 0. So a task needs the memory of
    a part, however long a conversation is.

    Null roles and texts are empty ones. Turns without a number come first, turns of the
    same number in the order of their roles and texts; repeated rows are kept. Rows without
    a conversation form one. Other columns are left out.
    """
    template = template or ChatTemplate()
    slim = turns.select(*[F.col(f"`{c}`").alias(name) for c, name in ((conversation, "c"), (turn, "t"), (role, "role"), (text, "text"))])
    filled = slim.fillna("", ["role", "text"])
    ordered = filled.repartition("c").sortWithinPartitions("c", "t", "role", "text").select("c", "role", "text")
    names = [conversation, "part", "formatted", "n_turns", "loss"]

    def formatted(rows: pa.Table, part: int) -> pa.RecordBatch:
        """All turns of ``rows``, joined by conversation; the first conversation goes on with ``part``."""
        ids, roles, texts = (column.combine_chunks() for column in rows.columns)
        buffer, ends, places = assemble(roles, texts, template, learned)
        last = np.asarray(pc.run_end_encode(ids).run_ends).astype(np.int64)
        first = np.append(0, last[:-1])
        counted = places[:, 1] >= 0
        spans = np.append(0, np.cumsum(counted))[np.append(0, last)]
        start, length, _ = places[counted].T
        start = start - np.repeat(places[first, 2], np.diff(spans))
        loss = pa.StructArray.from_arrays([pa.array(start, pa.int32()), pa.array(length, pa.int32())], names=["start", "length"])
        text = pa.Array.from_buffers(pa.string(), len(last), [None, pa.py_buffer(np.append(0, ends[last - 1]).astype(np.int32)), buffer])
        parts = np.where(first == 0, part, 0).astype(np.int32)
        columns = [ids.take(pa.array(first)), pa.array(parts), text, pa.array(last - first), pa.ListArray.from_arrays(spans.astype(np.int32), loss)]
        return pa.RecordBatch.from_arrays(columns, names=names)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, part = None, 0  # turns of the last conversation seen, which may go on
        for batch in batches:
            for start, end in chunks(offsets_and_bytes(as_binary(batch.column(2)))[0]):
                rows = pa.Table.from_batches([batch.slice(start, end - start)])
                rows = rows if waiting is None else pa.concat_tables([waiting, rows])
                runs = pc.run_end_encode(rows.column(0).combine_chunks()).run_ends
                done = runs[-2].as_py() if len(runs) > 1 else 0
                if done:
                    yield formatted(rows[:done], part)
                    part = 0
                waiting = rows[done:]
                if waiting.nbytes > PART_BYTES and len(waiting) > 1:
                    yield formatted(waiting[:-1], part)
                    waiting, part = waiting[-1:], part + 1
        if waiting is not None:
            yield formatted(waiting, part)

    kind = ordered.schema["c"].dataType.simpleString()
    return ordered.mapInArrow(pieces, f"`{conversation}` {kind}, part int, formatted string, n_turns long, loss array<struct<start:int,length:int>>")


def chat_digests(chats: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Read formatted conversations back and sum each of them up.

    ``chats`` is the result of ``format_chats``, whose parts follow each other. Returns per
    conversation ``n_turns``; ``turns_sha256`` over role, line feed, text and line feed of
    every turn; ``loss_chars`` and ``loss_sha256`` of all learned texts, without escapes and
    with nothing between them; and ``formatted_chars``.
    """
    template = template or ChatTemplate()
    conversation = chats.columns[0]
    names = [conversation, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, digests = None, ()
        for batch in batches:
            done = []
            for key, part, text, _, loss in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if part == 0:
                    if row:
                        done.append(row | {"turns_sha256": digests[0].hexdigest(), "loss_sha256": digests[1].hexdigest()})
                    row, digests = {conversation: key, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}, (hashlib.sha256(), hashlib.sha256())
                for role, said in template.turns(text):
                    digests[0].update(f"{role}\n{said}\n".encode())
                    row["n_turns"] += 1
                for span in loss:
                    learned = template.unescape(text[span["start"] : span["start"] + span["length"]])
                    digests[1].update(learned.encode())
                    row["loss_chars"] += len(learned)
                row["formatted_chars"] += len(text)
            yield pa.RecordBatch.from_pylist(done, schema)
        if row:
            yield pa.RecordBatch.from_pylist([row | {"turns_sha256": digests[0].hexdigest(), "loss_sha256": digests[1].hexdigest()}], schema)

    kinds = {"turns_sha256": pa.string(), "loss_sha256": pa.string()}
    slim = chats.select(conversation, "part", "formatted", "n_turns", "loss")
    key = pa.string() if slim.schema[0].dataType.simpleString() == "string" else pa.int64()
    schema = pa.schema([(n, key if n == conversation else kinds.get(n, pa.int64())) for n in names])
    return slim.mapInArrow(read, f"`{conversation}` {slim.schema[0].dataType.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
