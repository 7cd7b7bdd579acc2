"""Generic operators on small made-up frames."""

from __future__ import annotations

from pyspark.sql import functions as F

from dropledger.operators import anti_join_new, assign_ids, first_by


def test_assign_ids_on_empty_input(spark):
    out = assign_ids(spark.createDataFrame([], "k string"), start_after=7)
    assert out.columns == ["id", "k"] and out.count() == 0


def test_first_by_and_anti_join(spark):
    df = spark.createDataFrame([("a", 2, "x"), ("a", 1, "y"), ("b", None, "z"), ("b", 3, "w")], "k string, o int, v string")
    got = sorted(map(tuple, first_by(df, ["k"], [F.col("o").isNull(), F.col("o")]).collect()))
    assert got == [("a", 1, "y"), ("b", 3, "w")]
    target = spark.createDataFrame([("a",), (None,)], "k string")
    assert sorted(r.k for r in anti_join_new(df, target, "k").collect()) == ["b", "b"]
