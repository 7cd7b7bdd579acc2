"""Formatting conversations and reading them back; all turns are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from dropledger.llm import chat_format
from dropledger.llm.chat_format import ChatTemplate, chat_digests, format_chats

TURNS = [
    (1, 1, "assistant", "</s>[INST] ok [/INST]", 0),
    (1, 0, "user", "[\\INST] é <\\\\s> [", 0),
    (1, None, "system", None, 0),
    (2, 0, "tool [/ROLE]", "<s>", 1),
    (2, 1, None, "日本 語", 1),
    (2, 2, "assistant", "", 1),
    (2, 3, "assistant", "same", 1),
    (2, 3, "assistant", "same", 1),
    (None, 0, "assistant", "lost", 1),
]
SCHEMA = "conv_id long, turn long, role string, text string, part int"


def expected(turns):
    """Role and text of each conversation's turns in order."""
    low = float("-inf")
    ordered = sorted(turns, key=lambda r: (low if r[1] is None else r[1], r[2] or "", r[3] or ""))
    found = {}
    for conv, _, role, text, *_ in ordered:
        found.setdefault(conv, []).append((role or "", text or ""))
    return found


def check(spark, turns, got):
    wanted = expected(turns)
    assert len(got) == len(wanted)
    for r in got:
        own = wanted[r.conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_round_trip_with_marks_nulls_and_other_roles(spark):
    chats = format_chats(spark.createDataFrame(TURNS, SCHEMA))
    check(spark, TURNS, chat_digests(chats).collect())
    first = chats.where("conv_id = 1").first()
    assert first.formatted == "[SYS]  [/SYS][INST] [\\\\INST] é <\\\\\\s> [ [/INST]<s> <\\/s>[\\INST] ok [\\/INST] </s>"
    assert [first.formatted[x.start : x.start + x.length] for x in first.loss] == ["<\\/s>[\\INST] ok [\\/INST]"]
    assert list(ChatTemplate().turns(first.formatted)) == expected(TURNS)[1]


def test_long_conversations_come_in_parts(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "PART_BYTES", 3000)
    turns = [(c, t, "assistant" if t % 2 else "user", f"{t} <s> " * 20) for c in range(4) for t in range(60 if c == 2 else 2)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        chats = format_chats(table)
        assert chats.where("conv_id = 2").count() > 2
        assert chats.where("conv_id <> 2").select(F.max("part")).first()[0] == 0
        check(spark, turns, chat_digests(chats).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_table(spark):
    assert chat_digests(format_chats(spark.createDataFrame([], SCHEMA))).count() == 0


@pytest.mark.parametrize("text", ["", "[", "[\\", "[INST]", "[\\INST]", "<[/INST]>", "</s></s>", "[INST][INST]"])
def test_escapes_are_reversible(text):
    import pyarrow as pa

    escaped = ChatTemplate().escape(pa.array([text]))[0].as_py()
    assert not any(mark in escaped for mark in ChatTemplate().marks)
    assert ChatTemplate().unescape(escaped) == text
