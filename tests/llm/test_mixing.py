"""Source schedules against a plain earliest-deadline-first schedule (all sources are made up)."""

from __future__ import annotations

import random
from fractions import Fraction
from math import ceil, floor

from dropledger.llm import mixing


def plain_schedule(shares):
    """The source of every slot of a frame."""
    frame, done, order = sum(shares.values()), dict.fromkeys(shares, 0), []
    first = {share: min((s for s in shares if shares[s] == share), key=lambda s: (s is not None, s)) for share in shares.values()}
    rank = lambda s: (s is not None, s or "")
    for slot in range(frame):
        ready = [s for s in shares if done[s] < shares[s] and floor(Fraction(done[s] * frame, shares[s])) <= slot]
        chosen = min(ready, key=lambda s: (ceil(Fraction((done[s] + 1) * frame, shares[s])), rank(first[shares[s]]), rank(s)))
        done[chosen] += 1
        order.append(chosen)
    return order


def scheduled(spark, shares):
    rows = mixing.frame_schedule(spark.createDataFrame(list(shares.items()), "source string, share int")).orderBy("slot").collect()
    assert [r.slot for r in rows] == list(range(sum(shares.values())))
    seen = dict.fromkeys(shares, 0)
    for r in rows:
        assert (r.turn, r.share, r.frame) == (seen[r.source], shares[r.source], len(rows))
        seen[r.source] += 1
    return [r.source for r in rows]


def test_schedule_equals_a_plain_one(spark):
    choose = random.Random(5)
    for names in (["a"], [None, "a", "b"], [f"s{i:02}" for i in range(30)] + [None]):
        shares = {name: choose.choice([1, 1, 2, 3, 7, 20]) for name in names}
        order = scheduled(spark, shares)
        assert order == plain_schedule(shares)
        for source, share in shares.items():
            had = 0
            for slot, placed in enumerate(order, 1):
                had += placed == source
                assert abs(had - Fraction(share * slot, len(order))) < 1


def test_ten_thousand_sources_get_their_slots(spark):
    shares = {f"host{i}": 400 if i < 2 else 1 for i in range(10_000)}
    order = scheduled(spark, shares)
    for hot in ("host0", "host1"):
        at = [slot for slot, source in enumerate(order) if source == hot]
        assert all(floor(j * len(order) / 400) <= slot < ceil((j + 1) * len(order) / 400) for j, slot in enumerate(at))
