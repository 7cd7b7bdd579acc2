"""Repairs of the warehouse after runs that should not have overlapped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropledger.plans.warehouse import Warehouse

MONTH = ["settlement_year", "settlement_month"]


def repeated_couriers(dim: DataFrame) -> DataFrame:
    """Dimension rows that repeat a courier: ``removed_id``, the ``kept_id`` (smallest) and ``object_id``."""
    kept = dim.where(F.col("object_id").isNotNull()).groupBy("object_id").agg(F.min("id").alias("kept_id"))
    return dim.join(kept, "object_id").where("id > kept_id").select(F.col("id").alias("removed_id"), "kept_id", "object_id").distinct()


def merge_duplicate_couriers(wh: Warehouse) -> DataFrame:
    """Keep one dimension row per courier and move the others' orders, facts and ledger months to it.

    Months that several of a courier's rows hold repeat the same orders, so one stays
    and the rest are dropped. The ledger is written before the dimension: a run that
    stops in between is finished by the next. Returns one row per removed dimension row.
    """
    dim, ledger = wh.read("dds", "dm_courier"), wh.read("cdm", "dm_courier_ledger")
    removed = repeated_couriers(dim)
    owners = removed.select(F.col("removed_id").alias("_id"), F.col("kept_id").alias("_owner"))
    owners = owners.unionByName(removed.select(F.col("kept_id").alias("_id"), F.col("kept_id").alias("_owner"))).distinct()
    placed = ledger.join(owners, ledger["courier_id"] == owners["_id"], "left")
    merged = placed.where(F.col("_owner").isNotNull())
    turn = F.row_number().over(Window.partitionBy("_owner", *MONTH).orderBy("courier_id", "id"))
    merged = merged.withColumn("_stays", turn == 1)
    moved = merged.groupBy(F.col("courier_id").alias("removed_id")).agg(
        F.count_if("_stays").alias("moved_rows"), F.count_if(~F.col("_stays")).alias("dropped_rows")
    )
    report = removed.join(moved, "removed_id", "left").fillna(0, ["moved_rows", "dropped_rows"])
    if not removed.isEmpty():
        others = placed.where(F.col("_owner").isNull()).select(*ledger.columns)
        stays = merged.where("_stays").withColumn("courier_id", F.col("_owner")).select(*ledger.columns)
        # These writes make new versions, so the report still reads the old ones.
        owner = removed.select(F.col("removed_id").alias("courier_id"), "kept_id")
        for name in ("dm_orders", "fct_sales"):
            if wh.versions("dds", name):
                rows = wh.read("dds", name)
                wh.overwrite("dds", name, rows.join(owner, "courier_id", "left").withColumn("courier_id", F.coalesce("kept_id", "courier_id")).select(*rows.columns))
        wh.overwrite("cdm", "dm_courier_ledger", others.unionByName(stays))
        wh.overwrite("dds", "dm_courier", dim.join(removed.select(F.col("removed_id").alias("id")), "id", "left_anti"))
    return report.select("removed_id", "kept_id", "object_id", "moved_rows", "dropped_rows")
