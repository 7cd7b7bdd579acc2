"""Keep one row per key, chosen by a fixed order of other columns."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order`` (ascending, NULLs first).

    Written as ``row_number() = 1`` over the key, which Spark plans as a
    per-task group limit before the shuffle and a final one after it: each
    task forwards at most one row per key, so a key repeated a huge number of
    times never gathers its rows in one task, and unique keys cost one sort
    and one shuffle. Put ``col.isNull()`` ahead of a column whose NULLs should
    sort last. Rows tied on every ordering column are interchangeable only
    when the order covers every column; otherwise any one of them is kept.
    """
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    ranked = df.select(*keys, *columns, F.row_number().over(w).alias("_first"))
    return ranked.where(F.col("_first") == 1).select(*keys, *columns)
