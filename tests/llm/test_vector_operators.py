"""Embedding operators against brute force, on made-up vectors."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from dropledger.llm.components import connected_components
from dropledger.llm.embedding_duplicates import embedding_duplicates
from dropledger.llm.vector_search import Tree, calibrated_visits, nearest_neighbours
from dropledger.llm.vectors import chosen_by_hash, units

TABLE = "vec_id long, embedding array<float>, label string, links int"


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(2)
    base = random.normal(size=(300, 16))
    base[200:260] = base[200] + 0.15 * random.normal(size=(60, 16))
    base[260:280] = base[5]
    return base.astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, v.tolist(), None, 1) for i, v in enumerate(vectors)]
    rows += [(900, None, "x", 1), (901, [0.0] * 16, "x", 1), (902, [float("nan")] * 16, "x", 1), (903, [None] * 16, "x", 1), (950, [1.0], "x", 1)]
    return spark.createDataFrame(rows, TABLE)


def cosines(vectors):
    v = vectors.astype(float)
    v /= np.linalg.norm(v, axis=1)[:, None]
    return v @ v.T


def test_duplicates_equal_all_pairs(table, vectors):
    linked = cosines(vectors) >= 0.9
    np.fill_diagonal(linked, False)
    label = np.arange(len(vectors))
    for _ in label:
        label = np.minimum(label, np.where(linked, label[None, :], len(label)).min(1))
    got = {r.vec_id: r for r in embedding_duplicates(table).collect()}
    assert len(got) == len(vectors) + 5
    assert [got[i].n_links for i in range(len(vectors))] == linked.sum(1).tolist()
    assert [got[i].component_id for i in range(len(vectors))] == label.tolist()
    assert all(got[i].kept and got[i].n_links == 0 for i in (900, 901, 902, 903, 950))
    assert embedding_duplicates(table.limit(0)).count() == 0


def test_weak_links_are_found_among_many_pivots(spark):
    random = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=1)[:, None]
    base = unit(random.normal(size=(2000, 64)))
    aside = random.normal(size=base.shape)
    aside = unit(aside - (aside * base).sum(1)[:, None] * base)
    rows = np.concatenate([base, 0.76 * base + (1 - 0.76**2) ** 0.5 * aside])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    linked = embedding_duplicates(table, similar=0.75).where("n_links > 0").count()
    assert linked >= 0.97 * len(rows)


def test_neighbours_reach_recall_and_break_ties(table, vectors):
    scores = cosines(vectors)
    np.fill_diagonal(scores, -2)
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()
    hits = 0
    for query in range(0, len(vectors), 20):
        true = np.lexsort((np.arange(len(vectors)), -scores[query].round(12)))[:5]
        own = sorted((r.rank, r.vec_id) for r in found if r.query_id == query)
        hits += len({i for _, i in own} & set(true.tolist()))
        assert [rank for rank, _ in own] == [1, 2, 3, 4, 5]
    assert hits >= 0.9 * 5 * len(range(0, len(vectors), 20))
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 260] == [5, 261, 262, 263, 264]
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
    assert nearest_neighbours(table, F.col("vec_id") == 900).count() == 0
    assert nearest_neighbours(table, F.col("vec_id") < 0).count() == 0


def test_calibration_keeps_one_query_at_a_time(spark):
    random = np.random.default_rng(4)
    tree = Tree(units(random.normal(size=(64, 8))), [units(random.normal(size=(64, 8))) for _ in range(64)])
    vectors = random.normal(size=(128, 8))
    leaves = tree.leaf(units(vectors)).tolist()
    placed = spark.createDataFrame([(i, v.tolist(), leaf) for i, (v, leaf) in enumerate(zip(vectors, leaves))], "id long, vector array<double>, leaf long")
    queries = placed.select("id", "vector").toArrow()
    tracemalloc.start()
    visits = calibrated_visits(tree, placed, queries, 5, 1.0)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert 1 < visits <= 4096
    assert most < 10e6


def test_queries_are_marked_not_looked_up(table, monkeypatch):
    joined = []
    join = type(table).join
    monkeypatch.setattr(type(table), "join", lambda self, other, on=None, how=None: joined.append(how) or join(self, other, on, how))
    assert nearest_neighbours(table, F.col("vec_id") % 20 == 0).count() == 75
    assert "left_semi" not in joined


def test_rows_chosen_by_hash_are_the_same_given_their_number(spark):
    rows = spark.range(50_000)
    assert chosen_by_hash(rows, 300, 50_000).collect() == chosen_by_hash(rows, 300).collect()


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)}
