"""Token alignment against a plain walk over both encodings, on made-up texts."""

from __future__ import annotations

import os
from collections import Counter
from itertools import accumulate

import pytest

from dropledger.llm import token_alignment
from dropledger.llm.token_alignment import align_tokens, link_counts, link_support, token_groups, vocabulary

TEXTS = ["The quick brown fox", "a  b   c \n d", " x  ", "é è　 日本語 end.", "<|endoftext|> <s>hi</s>", "holds ▁ marks", "▁", "   ", "", None, "word " * 700, "x" * 4000 + " tail", "The quick brown fox"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def groups_of(text, files):
    """Groups of ids and linked pairs, by comparing the ends of all tokens."""
    if not text:
        return [], []
    a, b = (vocabulary(f) for f in files)
    ids = a.tokenizer.encode(" " + text, add_special_tokens=False).ids, b.model.encode(text)
    known = [v.tokens.to_pylist() for v in (a, b)]
    if any(b"".join(t[i] for i in x) != (" " + text).encode() for t, x in zip(known, ids, strict=True)):
        return [], []
    ends = [list(accumulate(len(t[i]) for i in x)) for t, x in zip(known, ids, strict=True)]
    groups, links, before = [], [], (0, 0)
    for end in sorted(set(ends[0]) & set(ends[1])):
        at = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append("|".join(",".join(map(str, x[m:n])) for x, m, n in zip(ids, before, at, strict=True)))
        links.append((ids[0][at[0] - 1], ids[1][at[1] - 1]))
        before = at
    return groups, links


@pytest.mark.parametrize("stretch", [1, 256])
def test_equals_a_plain_walk(spark, files, monkeypatch, stretch):
    monkeypatch.setattr(token_alignment, "STRETCH", stretch)
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int")
    found = token_groups(table, *files).cache()
    got = {r.doc_id: r for r in link_support(found, link_counts(found)).collect()}
    wanted = [groups_of(t, files) for t in TEXTS]
    counts = Counter(link for _, links in wanted for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    assert len(got) == len(TEXTS)
    for i, (groups, links) in enumerate(wanted):
        row = got[i]
        assert row.groups.decode() == ";".join(groups)
        assert row.n_groups == len(links)
        assert row.count_sum == sum(counts[link] for link in links)
        assert row.n_best == sum(counts[link] == highest[link[1]] for link in links)
    found.unpersist()
    tokens = {r.doc_id: r for r in align_tokens(table, *files).collect()}
    for i, (groups, _) in enumerate(wanted):
        ends = zip([0, *tokens[i].a_ends], tokens[i].a_ends, strict=False)
        assert [tokens[i].a_ids[a:b] for a, b in ends] == [[int(x) for x in g.split("|")[0].split(",")] for g in groups]


def test_empty_table(spark, files):
    empty = spark.createDataFrame([], "doc_id string, text string")
    assert align_tokens(empty, *files).count() == 0
    found = token_groups(empty, *files)
    assert link_support(found, link_counts(found)).count() == 0
