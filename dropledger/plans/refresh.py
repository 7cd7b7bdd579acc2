"""Warehouse refresh: stage the feeds, load the detail layer, upsert the ledger.

Each step reads tables written by the one before and writes its own before
the next step starts, so a refresh that stops midway resumes by running
again: staging appends only deliveries not yet staged, every detail load adds
only missing keys, and the ledger upsert is idempotent.
"""

from __future__ import annotations

from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropledger.config import FEED_COURIERS, FEED_RESTAURANTS
from dropledger.plans import deliveries as dl
from dropledger.plans import dimensions as dims
from dropledger.plans import ledger as lg
from dropledger.plans import reports, staging
from dropledger.functions import year_in_range
from dropledger.operators import anti_join_new, missing_from
from dropledger.plans.validation import QUARANTINE, Gate, RuleViolation, first_broken
from dropledger.plans.warehouse import Warehouse
from dropledger.schemas import DELIVERIES, LAYERS, LEDGER_COLUMNS, PAGE_REJECTS, QUARANTINE_ORDERS
from dropledger.session import COMPRESSION, materialize, stored
from dropledger.sources import feed_pages as fp

RAW_PAGES = fp.PAGE_META + ["http_status", "body"]
# Steps of a full refresh, in order.
STEPS = (
    "stage_restaurants", "stage_couriers", "stage_deliveries",
    "dm_courier", "dm_restaurants", "dm_timestamps", "dm_delivery", "dm_orders", "fct_sales",
    "courier_ledger",
)


def keep_raw_pages(wh: Warehouse, pages: DataFrame) -> None:
    """Append landed fetches not yet kept; what an earlier landing kept is never rewritten.

    Which ones are kept is found by their ids alone, so that no bodies are shuffled.
    """
    new = pages.select(*RAW_PAGES)
    if wh.exists("raw", "feed_pages"):
        kept = read_raw_pages(wh).select("page_id").join(pages.select("page_id"), "page_id", "left_semi")
        new = anti_join_new(new, stored(kept, "kept-pages"), "page_id")
    append_raw_pages(wh, new)


def append_raw_pages(wh: Warehouse, pages: DataFrame) -> None:
    writer = pages.write.mode("append").option("compression", COMPRESSION).partitionBy("feed", "batch_id")
    writer.parquet(wh.path("raw", "feed_pages"))


def read_raw_pages(wh: Warehouse) -> DataFrame:
    df = wh.spark.read.parquet(wh.path("raw", "feed_pages"))
    return df.select(*RAW_PAGES)


def record_page_rejects(wh: Warehouse, landed: staging.LandedPages) -> DataFrame:
    """Append rejected fetches not yet recorded to the page quarantine table."""
    rejects = landed.quarantine()
    known = wh.read("quarantine", "pages", PAGE_REJECTS).select("page_id")
    new = rejects.join(known, "page_id", "left_anti")
    new = materialize(new)
    wh.append("quarantine", "pages", new, PAGE_REJECTS)
    return new


def stage_snapshot(wh: Warehouse, landed: staging.LandedPages, feed: str) -> DataFrame:
    """Replace the staged snapshot of ``feed`` only with a complete batch."""
    current = wh.read("stg", feed)
    if landed.chosen_batch_id(feed) is None:
        return current
    new = staging.stage_snapshot(landed, feed, current)
    wh.overwrite("stg", feed, new)
    return wh.read("stg", feed)


def stage_deliveries(wh: Warehouse, landed: staging.LandedPages) -> DataFrame:
    """Append landed deliveries at or past the cursor that are not yet staged."""
    before = wh.latest_load("stg", "deliveries")
    wh.append("stg", "deliveries", staging.stage_deliveries(landed, wh.read("stg", "deliveries")))
    return wh.loaded_after("stg", "deliveries", before)


def stage_feeds(wh: Warehouse, pages: DataFrame) -> dict[str, DataFrame]:
    """Keep raw pages, quarantine rejected fetches, stage the three feeds."""
    keep_raw_pages(wh, pages)
    landed = staging.LandedPages(pages)
    record_page_rejects(wh, landed)
    return {
        "restaurants": stage_snapshot(wh, landed, FEED_RESTAURANTS),
        "couriers": stage_snapshot(wh, landed, FEED_COURIERS),
        "deliveries": stage_deliveries(wh, landed),
    }


def staged_orders(wh: Warehouse) -> DataFrame:
    """Order measures over every staged delivery (a full recomputation)."""
    return dl.order_totals(dl.deduplicate_deliveries(wh.read("stg", "deliveries")))


def absorbed_load(wh: Warehouse) -> tuple[int, int]:
    """The last load of staged deliveries that the detail layer has taken in, (-1, 0) before the first."""
    if not wh.exists("meta", "absorbed_loads"):
        return -1, 0
    last = wh.spark.read.parquet(wh.path("meta", "absorbed_loads")).agg(F.max(F.struct("version", "load")).alias("last")).first()["last"]
    return last["version"], last["load"]


def mark_absorbed(wh: Warehouse) -> None:
    """Note that every staged delivery has been through the detail loads."""
    last = wh.latest_load("stg", "deliveries")
    if last != absorbed_load(wh):
        wh.spark.createDataFrame([last], "version long, load long").write.mode("append").parquet(wh.path("meta", "absorbed_loads"))


def waiting_orders(wh: Warehouse) -> DataFrame:
    """Ids of orders set aside for an unknown courier who has since become known."""
    held = wh.read(QUARANTINE, "dm_orders", QUARANTINE_ORDERS).where("reason = 'unknown_courier'")
    keys = wh.read("dds", "dm_courier").select(F.col("object_id").alias("courier_id"))
    known = stored(held.join(keys, "courier_id", "left_semi").select("order_id").distinct(), "waiting-orders")
    return missing_from(known, wh.read("dds", "dm_orders"), "order_id")


class Pending:
    """Staged rows that the detail loads have to look at, and the measures of their orders.

    At first these are all. Later, an order can have changed only if a new row belongs to
    it or repeats one of its deliveries, or if its courier has become known; the rows of
    those orders are read, with every version of their deliveries. Their ids are small
    stored tables that Spark sends to the tasks reading the staged one, so a refresh
    shuffles what has arrived, not what is there.
    """

    def __init__(self, wh: Warehouse):
        self.wh, self.rows, self.order_ids = wh, wh.read("stg", "deliveries"), None
        # All loaded orders with their surrogates and measures, once this run has filled an empty order dimension.
        self.numbered: DataFrame | None = None
        # The orders of all facts, once this run has filled an empty fact table from ``numbered``.
        self.sold: DataFrame | None = None
        upto = absorbed_load(wh)
        if upto[0] == wh.latest_load("stg", "deliveries")[0]:
            staged = self.rows
            new = stored(wh.loaded_after("stg", "deliveries", upto).select("delivery_id").distinct(), "new-deliveries")
            touched = staged.join(new, "delivery_id", "left_semi").select("order_id")
            self.order_ids = stored(touched.unionByName(waiting_orders(wh)).distinct(), "touched-orders")
            deliveries = staged.join(self.order_ids, "order_id", "left_semi").select("delivery_id").distinct()
            self.rows = stored(staged.join(stored(deliveries, "touched-deliveries"), "delivery_id", "left_semi"), "pending-rows")

    @cached_property
    def unique(self) -> DataFrame:
        """The surviving version of every pending delivery, with the id of its order's time. Load the times first."""
        times = self.wh.read("dds", "dm_timestamps")
        return stored(dl.timed_deliveries(dl.settled_deliveries(self.rows), times), "pending-deliveries")

    @cached_property
    def orders(self) -> DataFrame:
        """Measures and courier surrogate of the pending orders; others that share a delivery with them are left out.

        Load the snapshot's new couriers first.
        """
        unique = vars(self).get("unique")  # stored only if the delivery dimension is loaded too
        totals = dl.settled_order_totals(dl.settled_deliveries(self.rows) if unique is None else unique)
        if self.order_ids is not None:
            totals = totals.join(self.order_ids, "order_id", "left_semi")
        return stored(dims.with_courier_sk(totals, self.wh.read("dds", "dm_courier")), "pending-orders")


def load_courier_dim(wh: Warehouse) -> DataFrame:
    new = dims.load_dm_courier(wh.read("stg", "couriers"), wh.read("dds", "dm_courier"))
    wh.append("dds", "dm_courier", new)
    return new


def load_restaurant_dim(wh: Warehouse) -> DataFrame:
    new = dims.load_dm_restaurants(wh.read("stg", "restaurants"), wh.read("dds", "dm_restaurants"))
    wh.append("dds", "dm_restaurants", new)
    return new


def year_rule() -> tuple[str, Column]:
    return "bad_year", year_in_range(F.col("order_ts"))


def load_time_dim(wh: Warehouse, pending: Pending, gate: Gate | None = None) -> DataFrame:
    """Add order times; those of years outside the range are violations."""
    times = pending.rows.select("order_ts").distinct().withColumn("reason", first_broken([year_rule()]))
    new = dims.load_dm_timestamps((gate or Gate(wh)).passed("dm_timestamps", times), wh.read("dds", "dm_timestamps"))
    wh.append("dds", "dm_timestamps", new)
    return new


def load_delivery_dim(wh: Warehouse, pending: Pending, gate: Gate | None = None) -> DataFrame:
    """Add deliveries; those ordered in a year outside the range are violations."""
    judged = pending.unique.withColumn("reason", first_broken([year_rule()]))
    new = dims.load_dm_delivery((gate or Gate(wh)).passed("dm_delivery", judged, kept=True, lookups=("timestamp_id",)), wh.read("dds", "dm_timestamps"), wh.read("dds", "dm_delivery"))
    wh.append("dds", "dm_delivery", new)
    return new


def load_order_dim(wh: Warehouse, pending: Pending, gate: Gate | None = None) -> DataFrame:
    """Add orders; those of an unknown courier or a year outside the range are violations."""
    first = not wh.versions("dds", "dm_orders")
    new = missing_from(pending.orders, wh.read("dds", "dm_orders"), "order_id")
    judged = new.withColumn("reason", first_broken([("unknown_courier", F.col("courier_sk").isNotNull()), year_rule()]))
    passed = (gate or Gate(wh)).passed("dm_orders", judged, kept=first, lookups=("courier_sk", "timestamp_id"))
    numbered = dims.numbered_orders(passed, wh.read("dds", "dm_timestamps"), wh.max_id("dds", "dm_orders"))
    rows = dims.order_rows(numbered)
    wh.append("dds", "dm_orders", rows)
    if first:
        pending.numbered = numbered
    return rows


def load_sales_fact(wh: Warehouse, pending: Pending, gate: Gate | None = None) -> DataFrame:
    """Add facts of loaded orders; those without a rating or with a negative amount are violations."""
    numbered, facts, first = pending.numbered, wh.read("dds", "fct_sales"), not wh.versions("dds", "fct_sales")
    if numbered is None:
        waiting = dims.with_order_sk(missing_from(pending.orders, facts, "order_id", "order_key"), wh.read("dds", "dm_orders"))
    else:
        waiting = missing_from(numbered.drop("timestamp_id"), facts, "order_id", "order_key")
    rules = [("no_rating", F.col("rate_count") > 0), ("negative_amount", (F.col("total_sum") >= 0) & (F.col("tip_sum") >= 0))]
    judged = waiting.withColumn("reason", first_broken(rules))
    passed = (gate or Gate(wh)).passed("fct_sales", judged, kept=numbered is not None, lookups=("courier_sk", "order_sk", "timestamp_id"))
    new = dims.fact_rows(passed, wh.max_id("dds", "fct_sales"))
    wh.append("dds", "fct_sales", new)
    if first and numbered is not None:
        pending.sold = passed.where(dl.order_level_ok())
    return new


def load_details(wh: Warehouse, gate: Gate | None = None) -> Pending:
    """The six detail loads in dependency order, each checked, then written before the next reads it.

    Works on the pending rows only; every load also skips keys already
    present, so a rerun or a resumed run adds nothing twice.
    """
    gate = gate or Gate(wh)
    load_courier_dim(wh)
    load_restaurant_dim(wh)
    pending = Pending(wh)
    for load in (load_time_dim, load_delivery_dim, load_order_dim, load_sales_fact):
        load(wh, pending, gate)
    mark_absorbed(wh)
    return pending


def staged_page(wh: Warehouse, offset: int, limit: int) -> DataFrame:
    """One page of staged deliveries in the stable page order.

    The positions are stored by range after the first page that a load's rows are asked
    for; later pages read only the ranges that hold them.
    """
    version, load = wh.latest_load("stg", "deliveries")
    name = f"delivery_positions/{version}-{load}"
    if not wh.exists("meta", f"{name}/_SUCCESS"):
        reports.positioned_deliveries(wh.read("stg", "deliveries")).write.mode("overwrite").partitionBy("range").parquet(wh.path("meta", name))
    schema = f"pos long, {DELIVERIES.toDDL()}, range int"
    return reports.page_at(wh.spark.read.schema(schema).parquet(wh.path("meta", name)), offset, limit)


def fact_orders(wh: Warehouse, touched: DataFrame | None = None) -> DataFrame:
    """Loaded facts shaped as orders (courier key, order time, measures) for the ledger.

    The courier and the month come from the order dimension, not the fact.
    With ``touched`` (courier surrogate and month keys) only the facts of
    those courier-months are read.
    """
    facts = wh.read("dds", "fct_sales")
    orders = wh.read("dds", "dm_orders").select(
        F.col("id").alias("_oid"), F.col("courier_id").alias("_csk"), "courier_key", "ts",
        F.year("ts").cast("int").alias("settlement_year"), F.month("ts").cast("int").alias("settlement_month"),
    )
    if touched is not None:
        keys = touched.select(F.col("courier_id").alias("_csk"), "settlement_year", "settlement_month")
        orders = orders.join(keys, ["_csk", "settlement_year", "settlement_month"], "left_semi")
    return facts.join(orders, facts["order_id"] == orders["_oid"], "inner").select(
        F.col("order_key").alias("order_id"), F.col("courier_key").alias("courier_id"),
        F.col("ts").alias("order_ts"), "total_sum", "tip_sum", "rate", F.lit(1).cast("long").alias("rate_count"),
    )


def ledger_watermark(wh: Warehouse) -> int:
    """Largest fact id already reflected in the ledger (0 before the first refresh)."""
    if not wh.exists("meta", "ledger_watermark"):
        return 0
    row = wh.spark.read.parquet(wh.path("meta", "ledger_watermark")).agg(F.max("fact_id").alias("m")).first()
    return 0 if row["m"] is None else int(row["m"])


def touched_by_new_facts(wh: Warehouse, after_fact_id: int) -> DataFrame:
    """Courier-months (courier surrogate, year, month) of facts with an id above ``after_fact_id``."""
    new = wh.read("dds", "fct_sales").where(F.col("id") > after_fact_id).select("order_id")
    orders = wh.read("dds", "dm_orders")
    return orders.join(new.withColumnRenamed("order_id", "id"), "id", "left_semi").select(
        "courier_id", F.year("ts").cast("int").alias("settlement_year"), F.month("ts").cast("int").alias("settlement_month")
    ).distinct()


def upsert_ledger(wh: Warehouse, computed: DataFrame, gate: Gate | None = None) -> None:
    """Check computed rows, merge them into their months and rewrite only those months."""
    judged = computed.select(*LEDGER_COLUMNS[1:], first_broken(lg.ledger_rules()).alias("reason"))
    passed = (gate or Gate(wh)).passed("dm_courier_ledger", judged)
    ledger = wh.read("cdm", "dm_courier_ledger")
    merged = lg.upsert_ledger(ledger, passed, start_after=wh.max_id("cdm", "dm_courier_ledger"))
    wh.overwrite_partitions("cdm", "dm_courier_ledger", merged)


def refresh_ledger_from_facts(
    wh: Warehouse, floor_scope: str = "month", gate: Gate | None = None, sold: DataFrame | None = None
) -> DataFrame:
    """Restate the courier-months that facts added since the last ledger refresh touch.

    Facts are frozen, so only those months can change. The fact-id watermark
    is written after the upsert; a run that stops in between restates the
    same months again, which changes nothing. ``sold`` holds the orders of all facts if
    this run has just loaded them; facts and orders are then not joined again.
    """
    mark = ledger_watermark(wh)
    top = wh.max_id("dds", "fct_sales")
    if top > mark:
        if mark:
            sold = fact_orders(wh, stored(touched_by_new_facts(wh, mark), "touched-months"))
        computed = lg.computed_ledger_rows(fact_orders(wh) if sold is None else sold, wh.read("dds", "dm_courier"), floor_scope, keep_long_names=True)
        upsert_ledger(wh, computed, gate)
        wh.spark.createDataFrame([(top,)], "fact_id long").write.mode("overwrite").parquet(wh.path("meta", "ledger_watermark"))
    return wh.read("cdm", "dm_courier_ledger")


def refresh_ledger_from_orders(wh: Warehouse, orders: DataFrame, floor_scope: str = "month") -> DataFrame:
    upsert_ledger(wh, lg.computed_ledger_rows(orders, wh.read("dds", "dm_courier"), floor_scope, keep_long_names=True))
    return wh.read("cdm", "dm_courier_ledger")


def validated_load(wh: Warehouse, on_violation: str) -> list[tuple[str, str, int | None, int]]:
    """Load every detail table and the ledger in order; stop at the first violation in fail mode.

    Returns per table its name, ``loaded``, ``failed`` or ``skipped``, the rows that broke
    a rule (None if skipped) and the rows that the table holds now.
    """
    gate, report = Gate(wh, on_violation), []
    loads = {
        "dm_courier": lambda: load_courier_dim(wh),
        "dm_restaurants": lambda: load_restaurant_dim(wh),
        "dm_timestamps": lambda: load_time_dim(wh, pending, gate),
        "dm_delivery": lambda: load_delivery_dim(wh, pending, gate),
        "dm_orders": lambda: load_order_dim(wh, pending, gate),
        "fct_sales": lambda: load_sales_fact(wh, pending, gate),
        "dm_courier_ledger": lambda: refresh_ledger_from_facts(wh, gate=gate, sold=pending.sold),
    }
    pending, stopped = Pending(wh), False
    for table, load in loads.items():
        status = "skipped" if stopped else "loaded"
        try:
            if not stopped:
                load()
        except RuleViolation:
            status, stopped = "failed", True
        layer = next(name for name, tables in LAYERS.items() if table in tables)
        violations = None if status == "skipped" else gate.violations.get(table, 0)
        report.append((table, status, violations, wh.read(layer, table).count()))
    if not stopped:
        mark_absorbed(wh)
    return report


def refresh_warehouse(wh: Warehouse, pages: DataFrame, on_violation: str = QUARANTINE) -> DataFrame:
    """Stage the feeds, load the detail layer, upsert the ledger; returns the ledger.

    Every table's new rows are checked before they are written (see ``Gate``).
    """
    gate = Gate(wh, on_violation)
    stage_feeds(wh, pages)
    return refresh_ledger_from_facts(wh, gate=gate, sold=load_details(wh, gate).sold)


def rebuild_from_raw_pages(wh: Warehouse, batch: int | None = None) -> DataFrame:
    """Empty every layer but the raw pages, then load them again from the pages up to ``batch``.

    Nothing is staged at first, so no cursor applies and late deliveries of old
    months load too. Returns the ledger.
    """
    pages = read_raw_pages(wh)
    landed = staging.LandedPages(pages if batch is None else pages.where(F.col("batch_id") <= batch))
    wh.create_layers(reset=True)
    stage_snapshot(wh, landed, FEED_RESTAURANTS)
    stage_snapshot(wh, landed, FEED_COURIERS)
    wh.append("stg", "deliveries", staging.new_landed_deliveries(landed, wh.read("stg", "deliveries")))
    return refresh_ledger_from_facts(wh, sold=load_details(wh).sold)


PROGRESS = "run_id string, step string, finished_at timestamp_ntz"


def completed_steps(wh: Warehouse, run_id: str) -> set[str]:
    """Steps of refresh ``run_id`` already finished (a handful of rows reach the driver)."""
    if not wh.exists("meta", "refresh_progress"):
        return set()
    log = wh.spark.read.parquet(wh.path("meta", "refresh_progress"))
    return {r["step"] for r in log.where(F.col("run_id") == run_id).select("step").collect()}


def _mark_done(wh: Warehouse, run_id: str, step: str) -> None:
    row = wh.spark.createDataFrame([(run_id, step)], "run_id string, step string").select(
        "run_id", "step", F.localtimestamp().alias("finished_at")
    )
    row.write.mode("append").parquet(wh.path("meta", "refresh_progress"))


def resumable_refresh(wh: Warehouse, pages: DataFrame, run_id: str, stop_after: str | None = None) -> DataFrame:
    """A refresh that records each finished step and, run again with the same id, skips them.

    Every step is idempotent on its own, so a step that stopped midway is
    simply run again; the log only saves repeating finished work.
    ``stop_after`` ends the run after that step (an operator's partial run).
    """
    done = completed_steps(wh, run_id)
    landed = cache(lambda: staging.LandedPages(pages))  # a run resumed after staging parses no page
    pending = cache(lambda: Pending(wh))
    actions = {
        "stage_restaurants": lambda: (keep_raw_pages(wh, pages), record_page_rejects(wh, landed()),
                                      stage_snapshot(wh, landed(), FEED_RESTAURANTS)),
        "stage_couriers": lambda: stage_snapshot(wh, landed(), FEED_COURIERS),
        "stage_deliveries": lambda: stage_deliveries(wh, landed()),
        "dm_courier": lambda: load_courier_dim(wh),
        "dm_restaurants": lambda: load_restaurant_dim(wh),
        "dm_timestamps": lambda: load_time_dim(wh, pending()),
        "dm_delivery": lambda: load_delivery_dim(wh, pending()),
        "dm_orders": lambda: load_order_dim(wh, pending()),
        "fct_sales": lambda: (load_sales_fact(wh, pending()), mark_absorbed(wh)),
        "courier_ledger": lambda: refresh_ledger_from_facts(wh, sold=None if "fct_sales" in done else pending().sold),
    }
    for step in STEPS:
        if step not in done:
            actions[step]()
            _mark_done(wh, run_id, step)
        if step == stop_after:
            break
    return wh.read("cdm", "dm_courier_ledger")
