"""Approximate nearest neighbours by cosine with a hierarchical k-means tree.

The tree is fitted to a bounded sample; then every vector is put into one of its leaves.
A query walks the tree best bin first: a priority queue holds the branches seen so far,
and the one nearest to the query is opened next, until enough leaves are visited. How
many are enough is calibrated: for a bounded set of queries the true neighbours are
found by comparing them with all vectors, and visits widen until the leaves visited
hold the wanted share of them.

Leaves and the queries that visit them meet in blocks of bounded size.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from dropledger.llm.vectors import chosen_by_hash, matrix, sample, units, usable_vectors
from dropledger.session import materialize

SAMPLE = 20_000
LEAF_ROWS = 500
MOST_LEAVES = 4096
BLOCK = 4096
CALIBRATION = 256
RECALL = 0.97
FOUND = "query_id long, vec_id long, score double"


def k_means(vectors: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Unit centres of at most ``count`` clusters."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(count, len(vectors))).astype(int)]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        sums = sums[np.abs(sums).max(1) > 0]
        centres = units(sums)
    return centres


@dataclass
class Tree:
    """Two levels of centres: branches, and the leaves below each; leaves are numbered in order."""

    branches: np.ndarray
    leaves: list[np.ndarray]

    @property
    def first(self) -> np.ndarray:
        return np.append(0, np.cumsum([len(x) for x in self.leaves]))

    def leaf(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest branch, then its nearest leaf."""
        branch, out = (vectors @ self.branches.T).argmax(1), np.zeros(len(vectors), np.int64)
        for i in np.unique(branch):
            own = branch == i
            out[own] = self.first[i] + (vectors[own] @ self.leaves[i].T).argmax(1)
        return out

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves in best-bin-first order."""
        first, order = self.first, []
        queue = [(-x, i, -1) for i, x in enumerate((self.branches @ query).tolist())]
        heapq.heapify(queue)
        while queue and len(order) < most:
            _, branch, leaf = heapq.heappop(queue)
            if leaf >= 0:
                order.append(leaf)
                continue
            for i, x in enumerate((self.leaves[branch] @ query).tolist()):
                heapq.heappush(queue, (-x, branch, int(first[branch]) + i))
        return order


def fit_tree(vectors: np.ndarray, leaves: int) -> Tree:
    branches = k_means(vectors, max(1, round(leaves**0.5)))
    nearest = (vectors @ branches.T).argmax(1)
    below = [k_means(vectors[nearest == i], max(1, round(leaves / len(branches)))) if (nearest == i).any() else branches[i : i + 1] for i in range(len(branches))]
    return Tree(branches, below)


def nearest_rows(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int) -> pa.Table:
    """The ``count`` vectors nearest to each query but its own, ties to the smaller id."""
    a, b = units(queries), units(vectors)
    scores = a @ b.T
    scores[query_ids[:, None] == ids[None, :]] = -np.inf
    if len(ids) > count:
        bound = np.partition(scores, len(ids) - count, 1)[:, len(ids) - count]
        chosen = (scores >= bound[:, None] - 1e-9) & (scores > -np.inf)
    else:
        chosen = scores > -np.inf
    row, column = np.nonzero(chosen)
    # Matrix products may round equal vectors differently; row by row they don't.
    exact = np.empty(len(row))
    for i in range(0, len(row), 1 << 16):
        part = slice(i, i + (1 << 16))
        exact[part] = (a[row[part]] * b[column[part]]).sum(1)
    order = np.lexsort((ids[column], -exact, row))
    row, column, exact = row[order], column[order], exact[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    row, column, exact = (x[place < count] for x in (row, column, exact))
    return pa.table({"query_id": query_ids[row], "vec_id": ids[column], "score": exact})


def best(found: DataFrame, count: int) -> DataFrame:
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def exact_neighbours(vectors: DataFrame, queries: pa.Table, count: int) -> DataFrame:
    """The true neighbours of a bounded set of queries: one pass over all vectors."""
    shared = vectors.sparkSession.sparkContext.broadcast((np.asarray(queries.column("id")), matrix(queries.column("vector"))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BLOCK):
                part = batch.slice(first, BLOCK)
                yield from nearest_rows(*shared.value, np.asarray(part.column(0)), matrix(part.column(1)), count).to_batches()

    return best(vectors.select("id", "vector").mapInArrow(compare, FOUND), count)


def calibrated_visits(tree: Tree, placed: DataFrame, queries: pa.Table, count: int, recall: float) -> int:
    """The number of leaves to visit until ``recall`` of the queries' true neighbours are met."""
    leaves = placed.select(F.col("id").alias("vec_id"), "leaf")
    true = exact_neighbours(placed, queries, count).join(leaves, "vec_id").select("query_id", "leaf").toArrow().to_pylist()
    wanted, needed, total = defaultdict(list), [], int(tree.first[-1])
    for row in true:
        wanted[row["query_id"]].append(row["leaf"])
    for i, query in zip(queries.column("id").to_pylist(), units(matrix(queries.column("vector"))), strict=True):
        place = {leaf: n for n, leaf in enumerate(tree.visits(query, total), 1)}
        needed += [place[leaf] for leaf in wanted.pop(i, ())]
    needed.sort()
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))) - 1)]) if needed else total


def nearest_neighbours(table: DataFrame, is_query: Column, count: int = 5, recall: float = RECALL, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (cosine) of each query's neighbours.

    Queries are the rows of ``table`` for which ``is_query`` holds; every other row is a
    candidate. Without queries there are no rows. Vectors without a defined cosine (see ``usable_vectors``) take no part.
    Equal scores go to the smaller id; repeated rows count once.
    """
    usable = usable_vectors(table, key, vector, F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows, asked = usable.agg(F.count("*"), F.count_if("is_query")).first()
    if not asked:
        return usable.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score")).limit(0)
    tree = fit_tree(sample(usable, SAMPLE, rows), min(MOST_LEAVES, max(1, rows // LEAF_ROWS)))
    shared = table.sparkSession.sparkContext.broadcast(tree)
    of_vector = usable.schema["vector"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.leaf(units(matrix(batch.column(1)))))], names=["id", "vector", "is_query", "leaf"])

    placed = materialize(usable.mapInArrow(place, f"id long, vector {of_vector}, is_query boolean, leaf long"))
    queries = placed.where("is_query").select("id", "vector")
    visits = calibrated_visits(tree, placed, chosen_by_hash(queries, CALIBRATION, asked).toArrow(), count, recall)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, query in enumerate(units(matrix(batch.column(1))) if len(batch) else ()):
                order = shared.value.visits(query, visits)
                own = batch.slice(i, 1).take(pa.array(np.zeros(len(order), np.int64)))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(order, pa.int64())], names=["id", "vector", "leaf"])

    walked = queries.mapInArrow(walk, f"id long, vector {of_vector}, leaf long")
    blocks = lambda df, name: df.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    sizes = blocks(placed, "parts").join(blocks(walked, "query_parts"), "leaf")
    own = lambda parts: F.pmod(F.xxhash64("id"), parts).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    meet = ["leaf", "part", "query_part"]
    left = walked.join(sizes, "leaf").withColumn("query_part", own("query_parts")).withColumn("part", every("parts")).select(*meet, "id", "vector")
    right = placed.join(sizes, "leaf").withColumn("part", own("parts")).withColumn("query_part", every("query_parts")).select(*meet, "id", "vector")

    def compare(queries: pa.Table, members: pa.Table) -> pa.Table:
        if not len(queries) or not len(members):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return nearest_rows(np.asarray(queries.column("id")), matrix(queries.column("vector")), np.asarray(members.column("id")), matrix(members.column("vector")), count)

    found = left.groupBy(*meet).cogroup(right.groupBy(*meet)).applyInArrow(compare, FOUND)
    return best(found, count).select("query_id", "rank", "vec_id", "score")
