"""Interleave sources to target weights by proportionate-fair (Pfair) scheduling.

Each source's documents are put into blocks of equal size. Time runs in slots, one block
each. A source whose weight is w releases its block j at slot j / w (rounded down) and
must have it placed before slot (j + 1) / w (rounded up). Placing the released block with
the earliest deadline meets every deadline, so after any number of slots t each source
has had w * t blocks, give or take less than one.

Weights are whole shares of a frame. Releases and deadlines repeat with the frame, so
one frame is scheduled once and every document then finds its slot by itself.

A source that runs out leaves its later slots empty; the others keep their pace. Every
document is kept.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def smoothed_shares(docs: DataFrame, source: str = "source", exponent: float = 0.5, frame: int = 1000) -> DataFrame:
    """``source`` and ``share``: shares in proportion to each source's row count to the power ``exponent``.

    Shares add up to about ``frame``; every source, null included, has one at least.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.pow(F.count("*"), F.lit(exponent)).alias("weight"))
    part = F.col("weight") / F.sum("weight").over(W.partitionBy())
    return sizes.select("source", F.greatest(F.lit(1), F.round(part * frame)).cast("int").alias("share"))


def frame_schedule(shares: DataFrame) -> DataFrame:
    """``source``, ``share``, ``frame``, ``turn``, ``slot``: one row per slot of the frame.

    Earliest deadline first among the released blocks. ``turn`` numbers a source's blocks
    within the frame. Sources with equal shares have the same releases and deadlines, so
    they take turns in the order of their names and are scheduled as one class; there are
    few different shares, however many sources. Ties between classes go to the one whose
    first source sorts first.
    """
    shares = shares.where("share > 0").select("source", F.col("share").cast("long").alias("share"))
    # A null source sorts before all others, also as the first of its class.
    classes = shares.groupBy("share").agg(F.min(F.struct("source"))["source"].alias("first"), F.count("*").alias("members"))
    listed = classes.groupBy().agg(F.sort_array(F.collect_list(F.struct("first", "share", "members"))).alias("all"), F.sum(F.col("share") * F.col("members")).alias("frame"))
    listed = listed.where(F.size("all") > 0).withColumn("stretch", F.ceil(F.sqrt("frame")))

    def place(state: Column, slot: Column) -> Column:
        def waiting(of: Column, i: Column) -> Column:
            done = F.element_at(state["done"], i + 1)
            round_ = F.floor(done / of["members"])
            released = F.floor(round_ * F.col("frame") / of["share"]) <= slot
            deadline = F.ceil((round_ + 1) * F.col("frame") / of["share"])
            return F.when((round_ < of["share"]) & released, F.struct(deadline.alias("deadline"), i.alias("i")))

        next_ = F.array_min(F.transform("all", waiting))["i"]
        # A list of one element, so that the choice is made once and then used twice.
        return F.element_at(
            F.transform(F.array(next_), lambda n: F.struct(F.transform(state["done"], lambda d, i: F.when(i == n, d + 1).otherwise(d)).alias("done"), F.concat(state["order"], F.array(n)).alias("order"))), 1
        )

    def place_stretch(state: Column, first: Column) -> Column:
        """The slots from ``first`` on. Each adds to a short list, since a list is copied when it grows."""
        slots = F.sequence(first, F.least(first + F.col("stretch"), F.col("frame")) - 1)
        start = F.struct(state["done"].alias("done"), F.expr("cast(array() as array<int>)").alias("order"))
        return F.aggregate(slots, start, place, lambda s: F.struct(s["done"].alias("done"), F.concat(state["order"], F.array(s["order"])).alias("order")))

    start = F.struct(F.transform("all", lambda _: F.lit(0).cast("long")).alias("done"), F.expr("cast(array() as array<array<int>>)").alias("order"))
    order = F.aggregate(F.sequence(F.lit(0).cast("long"), F.col("frame") - 1, F.col("stretch")), start, place_stretch, lambda s: F.flatten(s["order"]))
    slots = listed.select("all", "frame", F.posexplode(order).alias("slot", "i")).select("frame", F.col("slot").cast("long").alias("slot"), F.element_at("all", F.col("i") + 1).alias("of"))
    nth = F.row_number().over(W.partitionBy("of.share").orderBy("slot")) - 1
    slots = slots.select("of.share", "of.members", "frame", "slot", nth.alias("nth"))
    slots = slots.select("share", "frame", "slot", F.floor(F.col("nth") / F.col("members")).alias("turn"), (F.col("nth") % F.col("members")).alias("member"))
    members = shares.withColumn("member", F.row_number().over(W.partitionBy("share").orderBy("source")) - 1)
    return slots.join(members, ["share", "member"]).select("source", "share", "frame", "turn", "slot")


def mix_sources(docs: DataFrame, shares: DataFrame, block: int = 16, source: str = "source", key: str = "doc_id") -> DataFrame:
    """Add ``mix_block`` (the block within its source) and ``mix_slot`` to every document.

    Sorting by ``mix_slot`` gives the mix. Documents of a source are blocked in the order
    of a hash of their key, ``block`` different keys at a time; rows with equal source and
    key stay together. A null source is a source. Documents of sources without a positive
    share have a null slot and belong after the mix. Columns already named so are replaced.
    """
    docs = docs.drop("mix_block", "mix_slot")
    units = docs.select(F.col(source).alias("source"), F.col(key).alias("key")).distinct()
    # As many buckets as rows in each: both the places within and the sums across stay small.
    buckets = math.isqrt(docs.count()) + 1
    hashed = units.withColumn("hash", F.xxhash64("key")).withColumn("bucket", F.pmod("hash", F.lit(buckets)))
    before = W.partitionBy("source").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    bases = hashed.groupBy("source", "bucket").agg(F.count("*").alias("rows")).select(F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("base"))
    within = F.row_number().over(W.partitionBy("source", "bucket").orderBy("hash", "key")) - 1
    placed = hashed.withColumn("within", within).join(bases, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
    placed = placed.select("source", "key", F.floor((F.col("base") + F.col("within")) / block).alias("mix_block"))
    frame = frame_schedule(shares)
    each = frame.groupBy(F.col("source").alias("s")).agg(F.first("share").alias("share"), F.first("frame").alias("frame"), F.sort_array(F.collect_list(F.struct("turn", "slot"))).alias("turns"))
    turn = F.element_at("turns", (F.col("mix_block") % F.col("share")).cast("int") + 1)["slot"]
    slot = F.floor(F.col("mix_block") / F.col("share")) * F.col("frame") + turn
    timed = placed.join(each, F.col("source").eqNullSafe(F.col("s")), "left").select(F.col("source").alias("of_source"), F.col("key").alias("of_key"), "mix_block", slot.alias("mix_slot"))
    same = docs[source].eqNullSafe(timed["of_source"]) & docs[key].eqNullSafe(timed["of_key"])
    return docs.join(timed, same, "left").drop("of_source", "of_key")


def in_mix_order(mixed: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents of ``mix_sources`` sorted into the mix, without its columns."""
    return mixed.orderBy(F.col("mix_slot").asc_nulls_last(), F.xxhash64(key)).drop("mix_block", "mix_slot")
