"""Near-duplicate documents by ProbMinHash signatures.

A text is its set of five-word shingles. All weigh the same, however often they occur, so
that signatures follow the similarity that decides. Every shingle sends events to random registers of the signature, as a
Poisson process with its weight as rate; a register keeps its earliest event's shingle.
Once an event is later than every register's earliest, all later ones of its shingle
are too, and the shingle is finished. Two texts agree in a register with a probability
equal to their Jaccard similarity.

Signatures are cut into bands, and texts that agree in a band are compared by the exact
Jaccard similarity of their shingle sets. To keep this linear in the size of a group of
copies,

* texts with the same words are one class, represented by its smallest id;
* within a band's bucket every text is first compared with the text that shares most
  buckets with others, usually the one the others were copied from;
* only buckets that still hold different groups are compared pair by pair, in blocks of
  bounded size: first by signature, then, if that leaves a chance, by their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropledger.llm.batches import as_binary, chunks, offsets_and_bytes, ragged
from dropledger.llm.components import connected_components
from dropledger.llm.shingles import ODD, distinct_shingles, mix, powers, word_hashes
from dropledger.session import materialize

BANDS, ROWS = 24, 6
REGISTERS = BANDS * ROWS
SIMILAR = 0.8
#: Estimates at least this high are verified: over three standard deviations below SIMILAR.
MAYBE_SIMILAR = 0.68
BLOCK = 512
BAND_BITS = 31  # the lowest bits of a bucket's number name its band


def signatures(rows: np.ndarray, shingles: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """ProbMinHash signatures (``count`` by ``REGISTERS``) of weighted sets.

    A set's row number, shingle and weight stand at the same place; rows ascend. Empty
    sets get zeros.
    """
    never = np.uint64(2**64 - 1)
    registers = np.full(count * REGISTERS, never)
    time, turn = np.zeros(len(rows)), 0
    while len(rows):
        turn += 1
        random = mix(shingles * ODD + np.uint64(turn))
        time = time - np.log1p(-(random >> np.uint64(11)) * 2.0**-53) / weights
        register = (mix(random) % np.uint64(REGISTERS)).astype(np.int64)
        # Positive floats keep their order as integers; the shingle fills the lower half.
        event = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | shingles & np.uint64(0xFFFFFFFF)
        np.minimum.at(registers, rows * REGISTERS + register, event)
        last = registers.reshape(count, REGISTERS)[np.unique(rows)].max(1)
        latest = np.zeros(count, np.uint64)
        latest[np.unique(rows)] = last
        going = event < latest[rows]
        rows, shingles, weights, time = rows[going], shingles[going], weights[going], time[going]
    return np.where(registers == never, 0, registers & np.uint64(0xFFFFFFFF)).astype("<u4").reshape(count, REGISTERS)


def sketches(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``id``, a 128-bit fingerprint of the word sequence and the signature of every text with a word."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = as_binary(batch.column(1))
            for first, last in chunks(offsets_and_bytes(column)[0]):
                part = column[first:last]
                words, sizes = word_hashes(part)
                filled = np.flatnonzero(sizes)
                if len(filled) == 0:
                    continue
                starts = (np.cumsum(sizes) - sizes)[filled]
                place = np.arange(len(words)) - np.repeat(starts, sizes[filled])
                prints = [np.add.reduceat(mix(words + np.uint64(s)) * powers(ODD, int(sizes.max()))[place], starts) for s in (1, 2)]
                rows, shingles, _ = distinct_shingles(part)
                signed = signatures(rows, shingles, np.ones(len(rows)), len(part))[filled]
                blob = pa.Array.from_buffers(pa.binary(), len(filled), [None, pa.py_buffer(np.arange(len(filled) + 1, dtype=np.int32) * 4 * REGISTERS), pa.py_buffer(signed.tobytes())])
                ids = batch.column(0)[first:last].take(pa.array(filled))
                yield pa.RecordBatch.from_arrays([ids, *[pa.array(x.view(np.int64)) for x in prints], blob], names=["id", "print1", "print2", "signature"])

    return docs.select(F.col(key).cast("long").alias("id"), text).where(f"id is not null and `{text}` is not null").mapInArrow(sketch, "id long, print1 long, print2 long, signature binary")


def shingle_sets(docs: DataFrame, key: str, text: str, ids: DataFrame) -> DataFrame:
    """``id`` and the different shingles of the texts named in ``ids``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = as_binary(batch.column(1))
            for first, last in chunks(offsets_and_bytes(column)[0]):
                rows, shingles, _ = distinct_shingles(column[first:last])
                ends = np.searchsorted(rows, np.arange(last - first + 1)).astype(np.int32)
                sets = pa.ListArray.from_arrays(ends, pa.array((shingles & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], sets], names=["id", "shingles"])

    chosen = docs.select(F.col(key).cast("long").alias("id"), text).join(ids, "id", "left_semi")
    return chosen.mapInArrow(collect, "id long, shingles array<int>").dropDuplicates(["id"])


def similar_pairs(pairs: DataFrame, sets: DataFrame, similar: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose shingle sets have a Jaccard similarity of ``similar`` or more."""
    sides = [sets.select(F.col("id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab"]
    both = pairs.join(sides[0], "a").join(sides[1], "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return both.select("a", "b", (shared / (F.size("set_a") + F.size("set_b") - shared)).alias("jaccard")).where(F.col("jaccard") >= similar)


def central_pairs(members: DataFrame) -> DataFrame:
    """Each text of a bucket with the bucket's text that shares most buckets with others."""
    shared = members.groupBy("bucket").agg(F.count("*").alias("size"))
    members = members.join(shared, "bucket")
    central = members.groupBy("id").agg(F.sum("size").alias("weight"))
    centre = members.join(central, "id").groupBy("bucket").agg(F.max(F.struct("weight", (-F.col("id")).alias("id")))["id"].alias("centre"))
    pairs = members.join(centre, "bucket").select(F.least("id", -F.col("centre")).alias("a"), F.greatest("id", -F.col("centre")).alias("b"))
    return pairs.where("a <> b").distinct()


def remaining_links(members: DataFrame, classes: DataFrame, sets: DataFrame, groups: DataFrame, similar: float) -> DataFrame:
    """Links ``a``, ``b`` between texts of different groups that share a bucket.

    Signatures rule out most pairs, the shingle sets decide the others. Both happen where
    two blocks of a bucket meet, so only links leave the task, one per text and group.
    """
    grouped = members.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"))
    mixed = mixed.where("low <> high").select("bucket", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    open_ = grouped.join(mixed, "bucket").withColumn("block", block)
    # A pair of blocks meets in one task: each text goes to every pair that its block is in.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = open_.select("bucket", "id", "component", "block", other.alias("other"))
    met = met.select("bucket", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "id", "component", "block")
    met = met.join(classes.select("id", "signature"), "id").join(sets, "id")

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        ids, component, block = (np.asarray(table.column(c)) for c in ("id", "component", "block"))
        signed = np.frombuffer(b"".join(table.column("signature").to_pylist()), "<u4").reshape(-1, REGISTERS)
        shingles = table.column("shingles").combine_chunks()
        ends, flat = np.asarray(shingles.offsets).astype(np.int64), np.asarray(shingles.values)
        sizes = np.diff(ends)
        band, left, right = key[0].as_py() & BAND_BITS, key[1].as_py(), key[2].as_py()
        b, found = np.flatnonzero(block == right), []
        for i in np.flatnonzero(block == left):
            rest = b[(component[b] != component[i]) & ((left != right) | (ids[b] > ids[i]))]
            equal = signed[rest] == signed[i]
            rest, equal = rest[near := equal.mean(1) >= MAYBE_SIMILAR], equal[near]
            # A pair that agrees in several bands is compared in the bucket of the first.
            rest = rest[equal.reshape(-1, BANDS, ROWS).all(2).argmax(1) == band]
            if len(rest):
                own = np.sort(flat[ends[i] : ends[i + 1]])
                theirs = flat[ragged(ends[rest], sizes[rest])]
                at = np.minimum(np.searchsorted(own, theirs), len(own) - 1)
                shared = np.add.reduceat(own[at] == theirs, np.cumsum(sizes[rest]) - sizes[rest], dtype=np.int64)
                rest = rest[shared / (sizes[rest] + len(own) - shared) >= similar]
                rest = rest[np.unique(component[rest], return_index=True)[1]]
                found.append(np.column_stack([np.full(len(rest), ids[i]), ids[rest]]))
        links = np.concatenate(found) if found else np.empty((0, 2), np.int64)
        return pa.table({"a": pa.array(links[:, 0], pa.int64()), "b": pa.array(links[:, 1], pa.int64())})

    return met.groupBy("bucket", "left", "right").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similar: float = SIMILAR) -> DataFrame:
    """``doc_id``, ``group_id`` (smallest id of its group of near copies) and ``kept`` for every row.

    Documents are in one group if a chain of texts, each at least ``similar`` to the
    next, joins them. Null texts and texts without a word are in no group but their own
    (``group_id`` is their id), however many there are. Rows with equal ids share a
    fate: keep ids unique where single rows count. A null id gets null and is kept.
    """
    sketched = materialize(sketches(docs, key, text))
    same = ["print1", "print2"]
    classes = materialize(sketched.groupBy(*same).agg(F.min_by("signature", "id").alias("signature"), F.min("id").alias("id")))
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(F.substring("signature", i * (4 * ROWS) + 1, F.lit(4 * ROWS))).bitwiseAND(F.lit(~BAND_BITS)).bitwiseOR(i))
    members = classes.select("id", F.explode(bands).alias("bucket"))
    full = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1").select("bucket")
    members = materialize(members.join(full, "bucket"))
    sets = materialize(shingle_sets(docs, key, text, members.select("id").distinct()))
    links = materialize(similar_pairs(central_pairs(members), sets, similar).select("a", "b"))
    rest = remaining_links(members, classes, sets, connected_components(links), similar)
    groups = connected_components(links.unionByName(rest))
    grouped = classes.join(groups.withColumnRenamed("node", "id"), "id", "left").select(*same, F.coalesce("component", "id").alias("group_id"))
    found = sketched.join(grouped, same).select(F.col("id").alias(key), "group_id").distinct()
    alone = docs.select(F.col(key).cast("long").alias(key)).join(found, key, "left")
    group = F.coalesce("group_id", key)
    return alone.select(key, group.alias("group_id"), F.coalesce(group == F.col(key), F.lit(True)).alias("kept"))
