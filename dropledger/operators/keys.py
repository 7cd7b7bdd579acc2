"""Surrogate keys: dense, unique ids assigned in parallel.

``row_number()`` over a global order runs in one task and
``monotonically_increasing_id()`` alone leaves gaps of 2^33 between
partitions. Here the rows are first materialised, which fixes each row's
partition and position, then the rows of every partition are counted;
id = base + rows in earlier partitions + position in partition + 1. The counts,
one row per partition, are joined to the rows by partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropledger.session import materialize


def max_id(df: DataFrame, column: str = "id") -> int:
    """Largest value of ``column``, 0 for an empty table."""
    row = df.agg(F.max(column).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def assign_ids(
    df: DataFrame,
    id_column: str = "id",
    start_after: int = 0,
    order_by: list[str] | None = None,
) -> DataFrame:
    """Add ``id_column`` numbering the rows ``start_after + 1, start_after + 2, ...``.

    With ``order_by`` the rows are range-partitioned and sorted first, so ids
    follow that order (the same ids as ``row_number()`` over it) without a
    single-task window.
    """
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    fixed = materialize(df)
    part = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    placed = fixed.select("*", part.alias("_part"), position.alias("_position"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_part").agg(F.count("*").alias("_size"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    ids = F.lit(start_after).cast("long") + F.col("_offset") + F.col("_position") + 1
    return placed.join(F.broadcast(offsets), "_part").select(ids.alias(id_column), *fixed.columns)
