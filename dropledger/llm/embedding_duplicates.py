"""Near-duplicate embeddings through a pivot-permutation index.

Reference vectors, the pivots, are taken from a bounded sample so that no two are alike.
Every vector is described by its nearest pivots and enters the inverted list of each.
Vectors in one list that have at least two pivots in common are candidates and are
verified by their cosine in double precision. A pair is counted in the list of its
first common pivot only.

How many nearest pivots a vector needs depends on the table, so it is measured: a bounded
set of vectors is compared with all others, and the number is raised until the wanted
share of the true links found there have enough pivots in common.

Lists are compared in pairs of blocks of bounded size. A block pair returns a number of
links and one group label per vector, never the pairs themselves, so a large group of
near copies costs arithmetic but no rows. Equal vectors are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropledger.llm.components import connected_components
from dropledger.llm.vectors import matrix, sample, units, usable_vectors
from dropledger.session import materialize

NEAREST = 6
SHARED = 2
RECALL = 0.99
CALIBRATION = 1024
BLOCK = 1024
SAMPLE = 8192
UNLIKE = 0.7


def choose_pivots(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the vectors, in order, leaving out any that resembles an earlier one."""
    nearest, chosen = np.full(len(vectors), -1.0), []
    for i in range(len(vectors)):
        if len(chosen) == count:
            break
        if nearest[i] < UNLIKE:
            chosen.append(i)
            nearest = np.maximum(nearest, vectors @ vectors[i])
    return vectors[chosen]


def pivot_ranks(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The place of every pivot, from 0, in each vector's order of nearness."""
    order = np.argsort(-(vectors @ pivots.T), 1)
    ranks = np.empty(order.shape, np.int16)
    np.put_along_axis(ranks, order, np.arange(len(pivots), dtype=np.int16)[None, :], 1)
    return ranks


def pivots_needed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many nearest pivots each pair needs to have ``SHARED`` in common, from both sides' ranks."""
    shared = min(SHARED, left.shape[1]) - 1
    return np.partition(np.maximum(left, right), shared, 1)[:, shared].astype(np.int64) + 1


def calibrated_nearest(classes: DataFrame, pivots: np.ndarray, similar: float, recall: float) -> int:
    """The number of nearest pivots with which ``recall`` of the links are candidates.

    A bounded set of vectors is compared with all. Every vector linked to the set counts
    once, by its weakest link. Where links are rare the set may meet few of them, so
    pairs made to be just similar enough must reach the same share.
    """
    chosen = sample(classes, CALIBRATION)
    if not len(chosen):
        return NEAREST
    ranks = pivot_ranks(chosen, pivots)
    shared = classes.sparkSession.sparkContext.broadcast((chosen, ranks, pivots))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, own_ranks, all_pivots = shared.value
        counts = np.zeros(len(all_pivots) + 1, np.int64)
        for batch in batches:
            for first in range(0, len(batch), BLOCK):
                vectors = units(matrix(batch.column(0).slice(first, BLOCK)))
                cosines = vectors @ own.T
                # A vector of the set meets itself; equal vectors are one row here.
                cosines[(cosines < similar) | (cosines > 1 - 1e-12)] = np.inf
                weakest = cosines.argmin(1)
                linked = np.flatnonzero(np.isfinite(cosines[np.arange(len(vectors)), weakest]))
                if len(linked):
                    needed = pivots_needed(pivot_ranks(vectors[linked], all_pivots), own_ranks[weakest[linked]])
                    counts += np.bincount(needed, minlength=len(counts))
        needed = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(needed), pa.array(counts[needed])], names=["needed", "links"])

    found = classes.select("vector").mapInArrow(measure, "needed long, links long").groupBy("needed").agg(F.sum("links")).collect()
    true = np.zeros(len(pivots) + 1, np.int64)
    for needed, links in found:
        true[needed] = links
    aside = np.random.default_rng(0).normal(size=chosen.shape)
    aside -= (aside * chosen).sum(1, keepdims=True) * chosen
    length = np.sqrt((aside * aside).sum(1, keepdims=True))
    made = similar * chosen + math.sqrt(max(0.0, 1 - similar**2)) * aside / np.maximum(length, 1e-300)
    made = np.bincount(pivots_needed(ranks, pivot_ranks(made, pivots)), minlength=len(true))
    enough = [int(np.searchsorted(np.cumsum(x), recall * x.sum())) for x in (true, made)]
    return max(NEAREST, *enough)


def compare_blocks(pivot: int, pivots: int, similar: float, left: tuple, right: tuple, same: bool) -> dict[str, np.ndarray]:
    """Links between two blocks of one list: per linked vector, how many and a group label.

    A block is its ids, how many rows each stands for, its unit vectors and its nearest pivots.
    """
    (a, times_a, va, pa_), (b, times_b, vb, pb) = left, right
    listed = [np.zeros((len(x), pivots), np.float32) for x in (pa_, pb)]
    for marks, nearest in zip(listed, (pa_, pb), strict=True):
        np.put_along_axis(marks, nearest, 1, 1)
    earlier = listed[0][:, :pivot] @ listed[1][:, :pivot].T
    later = listed[0][:, pivot:] @ listed[1][:, pivot:].T
    linked = (earlier == 0) & (later >= min(SHARED, pivots)) & (va @ vb.T >= similar)
    if same:
        np.fill_diagonal(linked, False)
    counts = [linked @ times_b] if same else [linked @ times_b, times_a @ linked]
    labels = [a.copy(), a.copy() if same else b.copy()]
    most = np.iinfo(np.int64).max
    while True:
        low_b = np.minimum(labels[1], np.where(linked, labels[0][:, None], most).min(0, initial=most))
        low_a = np.minimum(labels[0], np.where(linked, low_b[None, :], most).min(1, initial=most))
        if same:
            low_a = low_b = np.minimum(low_a, low_b)
        if (low_a == labels[0]).all() and (low_b == labels[1]).all():
            break
        labels = [low_a, low_b]
    ids = a if same else np.concatenate([a, b])
    count = np.concatenate(counts).astype(np.int64)
    label = labels[0] if same else np.concatenate(labels)
    return {"id": ids[count > 0], "links": count[count > 0], "label": label[count > 0]}


def embedding_duplicates(table: DataFrame, similar: float = 0.9, key: str = "vec_id", vector: str = "embedding", recall: float = RECALL) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``table``.

    Two rows are linked if their cosine is ``similar`` or more; a component's id is its
    smallest ``vec_id``, and that row is kept. About ``recall`` of the links are found, or
    more, whatever the table's size. Vectors without a defined cosine (see
    ``usable_vectors``) have no links. A null id gets a null component and is kept.
    Labels and other columns play no part.
    """
    usable = usable_vectors(table, key, vector)
    prints = [F.xxhash64("vector").alias("print1"), F.xxhash64(F.lit(1), "vector").alias("print2")]
    printed = usable.select("id", "vector", *prints)
    classes = materialize(printed.groupBy("print1", "print2").agg(F.min("id").alias("id"), F.count("*").alias("times"), F.min_by("vector", "id").alias("vector")))
    rows = classes.count()
    pivots = choose_pivots(sample(classes, SAMPLE, rows), max(16, int(2.5 * math.sqrt(rows))))
    count = len(pivots)
    nearest = min(calibrated_nearest(classes, pivots, similar, recall), count) if count else 0
    shared = table.sparkSession.sparkContext.broadcast(pivots)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                angles = units(matrix(batch.column(2))) @ shared.value.T
                near = np.argpartition(-angles, nearest - 1, 1)[:, :nearest].astype(np.int32)
                ends = np.arange(len(batch) + 1, dtype=np.int32) * nearest
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(near.ravel()))], names=["id", "times", "vector", "pivots"])

    of_vector = classes.schema["vector"].dataType.simpleString()
    described = classes.select("id", "times", "vector").mapInArrow(describe, f"id long, times long, vector {of_vector}, pivots array<int>")
    described = materialize(described)
    lists = described.select(F.explode("pivots").alias("pivot")).groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = described.withColumn("pivot", F.explode("pivots")).join(lists, "pivot").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other", "blocks")

    def compare(group: tuple, rows: pa.Table) -> pa.Table:
        pivot, low, high = (x.as_py() for x in group)
        block = np.asarray(rows.column("block"))
        sides = []
        for part in (low, high):
            own = rows.filter(pa.array(block == part))
            flat = np.asarray(own.column("pivots").combine_chunks().flatten()).reshape(len(own), -1).astype(np.int64)
            vectors = matrix(own.column("vector"))
            sides.append((np.asarray(own.column("id")), np.asarray(own.column("times")), units(vectors) if len(own) else vectors, flat))
        if not len(sides[0][0]) or not len(sides[1][0]):
            return pa.table({c: pa.array([], pa.int64()) for c in ("id", "links", "label")})
        return pa.table(compare_blocks(pivot, count, similar, *sides, low == high))

    found = materialize(met.groupBy("pivot", "low", "high").applyInArrow(compare, "id long, links long, label long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("id", "label"))
    joined = classes.select("id", "times", "print1", "print2").join(links, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
    counted = joined.select("print1", "print2", (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    known = printed.drop("vector").join(counted, ["print1", "print2"]).select(F.col("id").alias(key), "n_links", "component").distinct()
    rows = table.select(F.col(key).cast("long").alias(key)).join(known, key, "left")
    component = F.coalesce("component", key)
    return rows.select(key, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col(key), F.lit(True)).alias("kept"))
