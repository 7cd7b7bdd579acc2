"""Bounded training samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: A class is ranked in so many parts first, so that a frequent one isn't ranked by one task.
PARTS = 16


def per_class(labelled: DataFrame, key: str, label: str, size: int, *columns: Column) -> DataFrame:
    """``size`` rows of each class, chosen by the hash of ``key``; label first, then ``columns``.

    Only keys and labels are ranked; the other columns are read for the chosen rows
    alone. Rows without a label take no part. The result is bounded by ``size`` times
    the number of classes.
    """
    slim = labelled.where(F.col(label).isNotNull()).select(F.col(key).alias("chosen"), F.col(label).alias("class"))
    chosen = slim.distinct().withColumn("part", F.pmod(F.xxhash64("chosen"), F.lit(PARTS)))
    for within in (["class", "part"], ["class"]):
        order = W.partitionBy(*within).orderBy(F.xxhash64("chosen"), "chosen")
        chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size).drop("place")
    chosen = F.broadcast(chosen.drop("part"))
    same = (labelled[key] == chosen["chosen"]) & (labelled[label] == chosen["class"])
    return labelled.join(chosen, same, "left_semi").select(label, *columns)


def any_rows(rated: DataFrame, key: str, size: int) -> DataFrame:
    """``size`` rows of ``rated``, chosen by the hash of ``key``: a sample small enough to broadcast."""
    return rated.orderBy(F.xxhash64(F.col(key)), key).limit(size)
