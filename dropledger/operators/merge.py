"""Key difference and keyed upsert."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def anti_join_new(
    source: DataFrame, target: DataFrame, source_key: str, target_key: str | None = None
) -> DataFrame:
    """Rows of ``source`` whose key equals no key of ``target`` (exact match).

    Written as a ``left_anti`` join: an outer join followed by ``IS NULL``
    would keep the target's columns through the shuffle.
    """
    target_key = target_key or source_key
    keys = target.select(F.col(target_key).alias("_k")).where(F.col("_k").isNotNull())
    return source.join(keys, source[source_key] == keys["_k"], "left_anti")


def missing_from(source: DataFrame, target: DataFrame, source_key: str, target_key: str | None = None) -> DataFrame:
    """``anti_join_new`` for a small, stored ``source`` and a large ``target``.

    The target is first cut down to the source's keys. Spark sends those to the target's
    tasks if they are below its broadcast threshold, so the target isn't shuffled.
    ``source`` is read twice and should be a stored table.
    """
    keys = source.select(F.col(source_key).alias("_k")).distinct()
    target_key = target_key or source_key
    known = target.select(F.col(target_key).alias("_k")).join(keys, "_k", "left_semi")
    return anti_join_new(source, known, source_key, "_k")


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    insert_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Merge ``updates`` into ``target`` on ``keys``.

    A matched row takes ``update_columns`` from ``updates`` and keeps every
    other column; an unmatched target row is kept as it is; an unmatched
    update row is inserted with ``insert_columns`` from ``updates`` (other
    target columns NULL). Nothing is deleted. Returns rows in ``target``'s
    column order plus a boolean ``_inserted`` marking new rows.
    """
    insert_columns = list(insert_columns) if insert_columns is not None else list(update_columns)
    t = target.withColumn("_in_target", F.lit(True))
    u = updates.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in updates.columns if c not in keys]).withColumn(
        "_in_updates", F.lit(True)
    )
    j = t.join(u, list(keys), "full_outer")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update_columns:
            out.append(F.when(F.col("_in_updates"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
        elif c in insert_columns:
            out.append(F.when(F.col("_in_target"), F.col(c)).otherwise(F.col(f"_u_{c}")).alias(c))
        else:
            out.append(F.col(c))
    inserted = F.col("_in_target").isNull().alias("_inserted")
    return j.select(*out, inserted)
