"""Staging: snapshots from complete batches, the delivery cursor and new deliveries."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropledger.config import DEFAULT_CURSOR_START, FEED_DELIVERIES, SNAPSHOT_FEEDS
from dropledger.functions import cursor_text
from dropledger.operators import anti_join_new, first_by
from dropledger.schemas import DELIVERY_COLUMNS
from dropledger.session import stored
from dropledger.sources import feed_pages as fp


class LandedPages:
    """Landed pages analysed once: per-record checks and a per-fetch summary."""

    def __init__(self, pages: DataFrame):
        self.pages = pages
        analysed = stored(fp.record_analysis(pages), "landed-records")
        self.records = analysed.where(F.col("record_no").isNotNull())
        # Stored, its size is known: Spark sends accepted pages to the records instead of shuffling those.
        self.summary = stored(fp.page_summary(analysed), "landed-pages")

    def batch_status(self) -> DataFrame:
        return fp.batch_status(self.summary)

    def quarantine(self) -> DataFrame:
        return fp.page_quarantine(self.summary)

    def accepted_deliveries(self) -> DataFrame:
        """Accepted delivery records of accepted fetches, with fetch order columns."""
        return fp.accepted_fetch_records(self.records, self.summary, FEED_DELIVERIES)

    def complete_batches(self, feed: str) -> DataFrame:
        return self.batch_status().where((F.col("feed") == feed) & F.col("complete")).select("batch_id")

    def chosen_batch_id(self, feed: str) -> int | None:
        """Id of the chosen snapshot batch of ``feed``, None when no batch is complete."""
        row = self.batch_status().where((F.col("feed") == feed) & F.col("chosen")).select("batch_id").first()
        return None if row is None else int(row["batch_id"])

    def snapshot_records(self, feed: str, batch_ids: DataFrame) -> DataFrame:
        return fp.batch_records(self.records, self.summary, feed, batch_ids)


def stage_snapshot(landed: LandedPages, feed: str, current: DataFrame) -> DataFrame:
    """The new staged snapshot of ``feed``: the chosen complete batch, else ``current`` unchanged.

    Records are kept as received, repeats included. Only the chosen batch id
    (one number) reaches the driver.
    """
    if feed not in SNAPSHOT_FEEDS:
        raise ValueError(f"{feed} is not a snapshot feed")
    batch = landed.chosen_batch_id(feed)
    if batch is None:
        return current.select("_id", "name")
    ids = landed.pages.sparkSession.createDataFrame([(batch,)], "batch_id long")
    return landed.snapshot_records(feed, ids).select("_id", "name")


def delivery_cursor(deliveries: DataFrame, start: dt.datetime = DEFAULT_CURSOR_START) -> DataFrame:
    """One row: the latest staged ``delivery_ts`` and the cursor text cut to whole seconds."""
    agg = deliveries.agg(F.max("delivery_ts").alias("max_delivery_ts"))
    return agg.select("max_delivery_ts", cursor_text(F.col("max_delivery_ts"), start).alias("cursor"))


def cursor_value(deliveries: DataFrame, start: dt.datetime = DEFAULT_CURSOR_START) -> Column:
    """The cursor as a zone-free timestamp literal; one value reaches the driver.

    As a literal, the cursor reaches the Parquet scan as a pushed filter.
    """
    text = delivery_cursor(deliveries, start).first()["cursor"]
    return F.lit(text).cast("timestamp_ntz")


def deliveries_since_cursor(landed: LandedPages, deliveries: DataFrame) -> DataFrame:
    """Accepted landed delivery records at or after the cursor, repeats kept."""
    cursor = cursor_value(deliveries)
    recs = landed.accepted_deliveries().where(F.col("delivery_ts") >= cursor)
    return recs.select("page_id", "record_no", *DELIVERY_COLUMNS)


FETCH_ORDER = ["fetched_at", "page_id", "record_no"]


def first_fetch_per_delivery(records: DataFrame) -> DataFrame:
    """One record per ``delivery_id``: earliest fetch, then lowest page id and record number."""
    return first_by(records, ["delivery_id"], FETCH_ORDER, [c for c in DELIVERY_COLUMNS if c != "delivery_id"] + FETCH_ORDER)


def stage_deliveries(landed: LandedPages, deliveries: DataFrame) -> DataFrame:
    """Deliveries to append: at or past the cursor, not yet staged, first fetch wins."""
    cursor = cursor_value(deliveries)
    recs = landed.accepted_deliveries().where(F.col("delivery_ts") >= cursor)
    new = anti_join_new(recs, deliveries, "delivery_id")
    return first_fetch_per_delivery(new).select(*DELIVERY_COLUMNS)


def new_landed_deliveries(landed: LandedPages, deliveries: DataFrame) -> DataFrame:
    """Accepted landed deliveries not yet staged, one per ``delivery_id``, with no cursor.

    This is what incremental ingest appends: late rows for old months are kept.
    """
    new = anti_join_new(landed.accepted_deliveries(), deliveries, "delivery_id")
    return first_fetch_per_delivery(new).select(*DELIVERY_COLUMNS)


def cursor_gap_report(landed: LandedPages, deliveries: DataFrame) -> DataFrame:
    """New landed deliveries older than the cursor: the time cursor would skip them."""
    cursor = cursor_value(deliveries)
    new = new_landed_deliveries(landed, deliveries)
    micros = F.timestamp_diff("MICROSECOND", F.col("delivery_ts"), cursor)
    behind = F.call_function("div", micros, F.lit(1_000_000))
    return new.where(F.col("delivery_ts") < cursor).select(
        "delivery_id", "order_ts", "delivery_ts", behind.cast("long").alias("behind")
    )


def snapshot_diff(landed: LandedPages, feed: str) -> DataFrame:
    """Records added, removed or renamed between the two latest complete batches of ``feed``.

    Each snapshot is reduced to its smallest name per ``_id``; names compare
    exactly. No rows when fewer than two batches are complete.
    """
    spark = landed.pages.sparkSession
    empty = spark.createDataFrame([], "_id string, change string, old_name string, new_name string")
    latest = [r["batch_id"] for r in landed.complete_batches(feed).orderBy(F.desc("batch_id")).limit(2).collect()]
    if len(latest) < 2:
        return empty
    new_id, old_id = latest
    ids = spark.createDataFrame([(new_id,), (old_id,)], "batch_id long")
    recs = landed.snapshot_records(feed, ids)
    names = recs.groupBy("batch_id", "_id").agg(F.min("name").alias("name"))
    new = names.where(F.col("batch_id") == new_id).select("_id", F.col("name").alias("new_name"))
    old = names.where(F.col("batch_id") == old_id).select("_id", F.col("name").alias("old_name"))
    j = old.join(new, "_id", "full_outer")
    change = (
        F.when(F.col("old_name").isNull(), F.lit("added"))
        .when(F.col("new_name").isNull(), F.lit("removed"))
        .when(F.col("old_name") != F.col("new_name"), F.lit("renamed"))
    )
    return j.select("_id", change.alias("change"), "old_name", "new_name").where(F.col("change").isNotNull())


def source_name_history(landed: LandedPages) -> DataFrame:
    """Which name the source showed for each courier and restaurant, from which batch to which.

    Only complete batches count. A name holds over successive ones; a key that is missing
    from a complete batch, or has another name there, starts a new row.
    """
    complete = landed.batch_status().where(F.col("feed").isin(*SNAPSHOT_FEEDS) & F.col("complete"))
    turn = F.row_number().over(Window.partitionBy("feed").orderBy("batch_id"))
    latest = F.max("batch_id").over(Window.partitionBy("feed"))
    batches = complete.select("feed", "batch_id", turn.alias("_turn"), latest.alias("_latest"))
    shown = [landed.snapshot_records(feed, batches.where(F.col("feed") == feed).select("batch_id")) for feed in SNAPSHOT_FEEDS]
    names = reduce(DataFrame.unionByName, shown).groupBy("feed", "batch_id", "_id").agg(F.min("name").alias("name"))
    same_name = Window.partitionBy("feed", "_id", "name").orderBy("_turn")
    runs = names.join(batches, ["feed", "batch_id"]).withColumn("_run", F.col("_turn") - F.row_number().over(same_name))
    ranges = runs.groupBy("feed", "_id", "name", "_run").agg(
        F.min("batch_id").alias("from_batch"), F.max("batch_id").alias("to_batch"), F.max("_latest").alias("_latest")
    )
    return ranges.select("feed", "_id", "from_batch", "to_batch", "name", (F.col("to_batch") == F.col("_latest")).alias("current"))
