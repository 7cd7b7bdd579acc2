"""Ready-made jobs over a folder of Parquet tables.

Each job takes a ``SparkSession`` and the folder holding the warehouse's input
tables (``feed_pages``, ``deliveries``, ``couriers``, ``restaurants``,
``courier_dim``, ``courier_ledger``, one ``<name>.parquet`` each) and returns
its result as a DataFrame. Jobs that write tables take a ``warehouse`` folder;
when none is given they build a new warehouse under the session's checkpoint
folder, seeded from the input tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropledger.config import FEED_COURIERS, FEED_RESTAURANTS
from dropledger.plans import deliveries as dl
from dropledger.plans import dimensions as dims
from dropledger.plans import ledger, live, marts, payout, quality, refresh, repairs, reports, staging
from dropledger.plans.validation import FAIL, QUARANTINE, Gate
from dropledger.plans.warehouse import SEED_TABLES, Warehouse
from dropledger.schemas import NUMBERED, QUARANTINE_ORDERS
from dropledger.sources import feed_pages as fp
from dropledger.sources.tables import read_table, table_path
from dropledger import streaming


def _orders(spark: SparkSession, source: str) -> DataFrame:
    return dl.order_totals(dl.deduplicate_deliveries(read_table(spark, source, "deliveries")))


def deduplicate_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """One row per staged delivery, the surviving version chosen by a fixed order."""
    return dl.deduplicate_deliveries(read_table(spark, source, "deliveries"))


def order_totals(spark: SparkSession, source: str) -> DataFrame:
    """Per order: deliveries, amount, tips and rounded mean rating."""
    return _orders(spark, source)


def courier_monthly_payout(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """What each snapshot courier is owed per month, with the minimum applied to the month.

    Orders that cannot be loaded and payouts whose name is too long for the ledger are set
    aside, with their reasons, in the quarantine of ``warehouse`` (by default a new one).
    """
    gate = Gate(_warehouse(spark, source, warehouse, []))
    couriers = read_table(spark, source, "couriers")
    flagged = dl.with_courier_known(_orders(spark, source), dl.known_courier_keys(couriers))
    orders = gate.passed("orders", flagged.withColumn("reason", dl.unloadable_reason()).drop("courier_known"))
    payouts = payout.courier_monthly_payout(orders, couriers, keep_long_names=True)
    too_long = F.when(payout.name_too_long(F.col("courier_name")), F.lit("long_name"))
    return gate.passed("payouts", payouts.withColumn("reason", too_long))


def tiered_payout_per_order(spark: SparkSession, source: str) -> DataFrame:
    """Courier payout with the tier minimum applied to each order."""
    return payout.courier_monthly_payout(
        _orders(spark, source), read_table(spark, source, "couriers"), floor_scope="order"
    )


def courier_payout_statement(spark: SparkSession, source: str) -> DataFrame:
    """Per courier-month: payout, tier, deliveries and orders held back by a load rule."""
    orders = _orders(spark, source)
    couriers = read_table(spark, source, "couriers")
    held = dl.quarantine_unloadable_orders(orders, dl.known_courier_keys(couriers))
    return payout.courier_payout_statement(orders, couriers, held)


def courier_month_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Exact sums behind the payout per courier and month, before tiers."""
    return payout.courier_month_rollup(_orders(spark, source), read_table(spark, source, "couriers"))


def courier_month_tier(spark: SparkSession, source: str) -> DataFrame:
    """Tier, share and minimum of every courier-month, and whether the minimum is paid."""
    return payout.courier_month_tier(_orders(spark, source), read_table(spark, source, "couriers"))


def payout_mode_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Monthly-minimum against per-order-minimum payout per courier-month."""
    return payout.payout_mode_comparison(_orders(spark, source), read_table(spark, source, "couriers"))


def quarantine_unloadable_orders(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Set aside the orders that cannot be loaded into the fact table, with the first failing reason.

    They replace the orders in the quarantine of ``warehouse`` (by default a new one).
    """
    wh = _warehouse(spark, source, warehouse, [])
    keys = dl.known_courier_keys(read_table(spark, source, "couriers"), read_table(spark, source, "courier_dim"))
    wh.overwrite(QUARANTINE, "unloadable_orders", dl.quarantine_unloadable_orders(_orders(spark, source), keys), QUARANTINE_ORDERS)
    return wh.read(QUARANTINE, "unloadable_orders", QUARANTINE_ORDERS)


# --- landed pages -----------------------------------------------------------

def _landed(spark: SparkSession, source: str) -> staging.LandedPages:
    return staging.LandedPages(read_table(spark, source, "feed_pages"))


def decode_feed_pages(spark: SparkSession, source: str) -> DataFrame:
    """Typed records of every accepted landed record, bound by key name."""
    return fp.decode_feed_pages(_landed(spark, source).records)


def schema_drift_guard(spark: SparkSession, source: str) -> DataFrame:
    """Accept or reject every landed record with a reason, listing undeclared keys."""
    return fp.schema_drift_guard(_landed(spark, source).records)


def page_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """Every landed fetch that must not be loaded, with the reason."""
    return _landed(spark, source).quarantine()


def unknown_field_report(spark: SparkSession, source: str) -> DataFrame:
    """Keys the source sends that the feed schema does not declare."""
    return fp.unknown_field_report(_landed(spark, source).records)


def omitted_field_defaults(spark: SparkSession, source: str) -> DataFrame:
    """Delivery records whose amount or tip was omitted and defaulted to zero."""
    return fp.omitted_field_defaults(_landed(spark, source).records)


def outage_safe_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Per feed and batch: completeness and which snapshot batch may replace staging."""
    return _landed(spark, source).batch_status()


def raw_history(spark: SparkSession, source: str, batch: int | None = None) -> DataFrame:
    """Courier and restaurant records as received in each landed batch, kept in a raw store first."""
    return kept_raw_history(spark, source, batch)


def delivery_cursor(spark: SparkSession, source: str) -> DataFrame:
    """The ingest cursor: latest staged delivery time cut to whole seconds."""
    return staging.delivery_cursor(read_table(spark, source, "deliveries"))


def deliveries_since_cursor(spark: SparkSession, source: str) -> DataFrame:
    """Accepted landed delivery records at or after the ingest cursor."""
    return staging.deliveries_since_cursor(_landed(spark, source), read_table(spark, source, "deliveries"))


def cursor_gap_report(spark: SparkSession, source: str) -> DataFrame:
    """New landed deliveries that the time cursor would skip."""
    return staging.cursor_gap_report(_landed(spark, source), read_table(spark, source, "deliveries"))


def courier_snapshot_diff(spark: SparkSession, source: str) -> DataFrame:
    """Couriers added, removed or renamed between the two latest complete snapshots."""
    return staging.snapshot_diff(_landed(spark, source), FEED_COURIERS)


def restaurant_snapshot_diff(spark: SparkSession, source: str) -> DataFrame:
    """Restaurants added, removed or renamed between the two latest complete snapshots."""
    return staging.snapshot_diff(_landed(spark, source), FEED_RESTAURANTS)


def source_name_history(spark: SparkSession, source: str) -> DataFrame:
    """Every name the source showed for a courier or restaurant, with its range of batches."""
    return staging.source_name_history(_landed(spark, source))


# --- warehouse loads ----------------------------------------------------------

def _warehouse(
    spark: SparkSession, source: str, warehouse: str | None, tables: list[str], read_only: tuple[str, ...] = ()
) -> Warehouse:
    """The warehouse a job writes to: ``tables`` are copied in once, ``read_only`` ones read in place.

    A new scratch warehouse also reads staged deliveries in place and keeps new ones beside them.
    """
    if warehouse:
        return Warehouse(spark, warehouse).seed(source, tables).attach(source, list(read_only))
    beside = [t for t in tables if SEED_TABLES[t][1] in NUMBERED]
    wh = Warehouse.scratch(spark).seed(source, [t for t in tables if t not in beside])
    return wh.attach(source, [*read_only, *beside])


def create_layers(spark: SparkSession, source: str, warehouse: str | None = None, reset: bool = False) -> DataFrame:
    """Create the staging, detail and mart tables that are missing; ``reset`` empties all.

    Returns each table's layer, name, number of columns and rows. A warehouse of its own
    reads the tables of ``source`` in place.
    """
    wh = _warehouse(spark, source, warehouse, [], read_only=() if warehouse else tuple(SEED_TABLES))
    return wh.create_layers(reset=reset)


def load_dm_courier(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Append the snapshot's new couriers to the courier dimension; returns the appended rows."""
    wh = _warehouse(spark, source, warehouse, ["courier_dim"], read_only=("couriers",))
    return refresh.load_courier_dim(wh)


def load_dm_restaurants(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Append the snapshot's new restaurants to the restaurant dimension; returns the appended rows."""
    wh = _warehouse(spark, source, warehouse, [], read_only=("restaurants",))
    return refresh.load_restaurant_dim(wh)


def load_dm_timestamps(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Append unseen order times with calendar parts; out-of-range years go to quarantine."""
    wh = _warehouse(spark, source, warehouse, [], read_only=("deliveries",))
    return refresh.load_time_dim(wh, refresh.Pending(wh))


def load_dm_delivery(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Append unseen deliveries filed under their order's time id."""
    wh = _warehouse(spark, source, warehouse, [], read_only=("deliveries",))
    pending = refresh.Pending(wh)
    refresh.load_time_dim(wh, pending)
    return refresh.load_delivery_dim(wh, pending)


def load_dm_orders(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Append unseen orders with courier and time surrogates; unloadable orders go to quarantine."""
    wh = _warehouse(spark, source, warehouse, ["courier_dim"], read_only=("deliveries", "couriers"))
    refresh.load_courier_dim(wh)
    pending = refresh.Pending(wh)
    refresh.load_time_dim(wh, pending)
    return refresh.load_order_dim(wh, pending)


def _load_facts(wh: Warehouse) -> DataFrame:
    refresh.load_courier_dim(wh)
    pending = refresh.Pending(wh)
    refresh.load_time_dim(wh, pending)
    refresh.load_order_dim(wh, pending)
    return refresh.load_sales_fact(wh, pending)


def load_fct_sales(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Append a frozen sales fact per loaded order without one; returns the appended facts."""
    wh = _warehouse(spark, source, warehouse, ["courier_dim"], read_only=("deliveries", "couriers"))
    return _load_facts(wh)


def snowflake_wide_facts(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Each sales fact joined to its order, courier and settlement month."""
    wh = _warehouse(spark, source, warehouse, ["courier_dim"], read_only=("deliveries", "couriers"))
    _load_facts(wh)
    return dims.snowflake_wide_facts(wh.read("dds", "fct_sales"), wh.read("dds", "dm_orders"), wh.read("dds", "dm_courier"))


def courier_ledger(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Recompute every courier-month and upsert it into the ledger; returns the whole ledger."""
    wh = _warehouse(spark, source, warehouse, ["courier_dim", "courier_ledger"], read_only=("deliveries", "couriers"))
    refresh.load_courier_dim(wh)
    return refresh.refresh_ledger_from_orders(wh, refresh.staged_orders(wh))


def ledger_month_backfill(
    spark: SparkSession, source: str, first: tuple[int, int] = (2024, 1), last: tuple[int, int] = (2024, 6),
    warehouse: str | None = None,
) -> DataFrame:
    """Recompute and upsert only the settlement months from ``first`` to ``last`` (inclusive)."""
    wh = _warehouse(spark, source, warehouse, ["courier_dim", "courier_ledger"], read_only=("deliveries", "couriers"))
    refresh.load_courier_dim(wh)
    staged = wh.read("stg", "deliveries")
    start = lambda year, month: F.lit(f"{year}-{month:02d}-01").cast("timestamp_ntz")
    after = last[0] + last[1] // 12, last[1] % 12 + 1
    inside = (F.col("order_ts") >= start(*first)) & (F.col("order_ts") < start(*after))
    orders = dl.orders_among(staged, staged.where(inside).select("order_id").distinct())
    computed = ledger.computed_ledger_rows(orders, wh.read("dds", "dm_courier"), keep_long_names=True)
    refresh.upsert_ledger(wh, computed.where(ledger.month_in_range(first, last)))
    return wh.read("cdm", "dm_courier_ledger").where(ledger.month_in_range(first, last))


def ledger_recompute_audit(spark: SparkSession, source: str) -> DataFrame:
    """Stored ledger against a fresh recomputation: unchanged, changed, new or stale."""
    couriers = read_table(spark, source, "couriers")
    dim = read_table(spark, source, "courier_dim")
    full_dim = dim.unionByName(dims.load_dm_courier(couriers, dim))
    computed = ledger.computed_ledger_rows(_orders(spark, source), full_dim)
    return ledger.ledger_recompute_audit(read_table(spark, source, "courier_ledger"), computed, dim)


def ledger_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Per settlement month, stored ledger counts and amounts against loadable staged orders."""
    keys = dl.known_courier_keys(read_table(spark, source, "couriers"), read_table(spark, source, "courier_dim"))
    return ledger.ledger_reconciliation(read_table(spark, source, "courier_ledger"), dl.loadable_orders(_orders(spark, source), keys))


def merge_duplicate_couriers(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Merge couriers that were loaded twice, with their ledger months; returns the removed rows."""
    return repairs.merge_duplicate_couriers(_warehouse(spark, source, warehouse, ["courier_dim", "courier_ledger"]))


def refresh_warehouse(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Stage the three feeds, load the detail tables, upsert the ledger; returns the ledger."""
    wh = _warehouse(spark, source, warehouse, list(SEED_TABLES))
    return refresh.refresh_warehouse(wh, read_table(spark, source, "feed_pages"))


def validated_warehouse_load(spark: SparkSession, source: str) -> DataFrame:
    """Load an empty warehouse twice: once stopping at the first rule broken, once setting violations aside.

    Returns what became of each table in each mode.
    """
    report = []
    for mode in (FAIL, QUARANTINE):
        wh = _warehouse(spark, source, None, [], read_only=("deliveries", "couriers", "restaurants"))
        report += [(mode, *row) for row in refresh.validated_load(wh, mode)]
    return spark.createDataFrame(report, "mode string, table_name string, status string, violations long, rows_written long")


def rebuild_from_raw_history(
    spark: SparkSession, source: str, batch: int | None = None, warehouse: str | None = None
) -> DataFrame:
    """Rebuild every layer from the landed pages alone, as of ``batch`` (by default the latest).

    Returns the rebuilt ledger under the couriers' business keys.
    """
    wh = _warehouse(spark, source, warehouse, [])
    refresh.keep_raw_pages(wh, read_table(spark, source, "feed_pages"))
    return live.by_business_key(wh, refresh.rebuild_from_raw_pages(wh, batch))


def stage_restaurants(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Replace the staged restaurants with the latest complete landed batch, else keep them."""
    wh = _warehouse(spark, source, warehouse, [], read_only=("restaurants",))
    landed = _landed(spark, source)
    refresh.record_page_rejects(wh, landed)
    return refresh.stage_snapshot(wh, landed, FEED_RESTAURANTS)


def stage_couriers(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Replace the staged couriers with the latest complete landed batch, else keep them."""
    wh = _warehouse(spark, source, warehouse, [], read_only=("couriers",))
    landed = _landed(spark, source)
    refresh.record_page_rejects(wh, landed)
    return refresh.stage_snapshot(wh, landed, FEED_COURIERS)


def stage_deliveries(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Append landed deliveries at or past the cursor not yet staged; returns the appended rows."""
    wh = _warehouse(spark, source, warehouse, ["deliveries"])
    landed = _landed(spark, source)
    refresh.record_page_rejects(wh, landed)
    return refresh.stage_deliveries(wh, landed)


def kept_raw_history(spark: SparkSession, source: str, batch: int | None = None, warehouse: str | None = None) -> DataFrame:
    """Keep landed pages by feed and batch in the warehouse, then read snapshots back as received."""
    wh = _warehouse(spark, source, warehouse, [])
    refresh.keep_raw_pages(wh, read_table(spark, source, "feed_pages"))
    return fp.raw_history(refresh.read_raw_pages(wh), batch)


# --- data quality -------------------------------------------------------------

def _quality_tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    names = ["deliveries", "couriers", "restaurants", "courier_dim", "courier_ledger"]
    return {n: read_table(spark, source, n) for n in names}


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """NULL counts of every required column of the staging and warehouse tables."""
    return quality.check_not_null(_quality_tables(spark, source))


def check_range(spark: SparkSession, source: str) -> DataFrame:
    """Rows breaking the declared value ranges of deliveries and the ledger."""
    return quality.check_range(read_table(spark, source, "deliveries"), read_table(spark, source, "courier_ledger"))


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """Key values occurring more than once where a key must identify one row."""
    return quality.check_unique(_quality_tables(spark, source))


def check_foreign_key(spark: SparkSession, source: str) -> DataFrame:
    """Child key values without a parent row."""
    return quality.check_foreign_key(_quality_tables(spark, source))


def check_type_bounds(spark: SparkSession, source: str) -> DataFrame:
    """Names too long for the ledger and money beyond the money type."""
    return quality.check_type_bounds(_quality_tables(spark, source))


def quality_summary(spark: SparkSession, source: str) -> DataFrame:
    """Violation counts per table and rule across all checks."""
    return quality.quality_summary(_quality_tables(spark, source))


# --- reports ------------------------------------------------------------------

def _payout(spark: SparkSession, source: str) -> DataFrame:
    return payout.courier_monthly_payout(_orders(spark, source), read_table(spark, source, "couriers"))


def monthly_company_totals(spark: SparkSession, source: str) -> DataFrame:
    """Company totals of orders, value, fees, payouts, tips and rewards per month."""
    return reports.monthly_company_totals(_payout(spark, source))


def courier_annual_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per courier and year: months worked, orders, order value and reward."""
    return reports.courier_annual_summary(_payout(spark, source))


def top_couriers_by_reward(spark: SparkSession, source: str) -> DataFrame:
    """The ten couriers with the highest reward in each month."""
    return reports.top_couriers_by_reward(_payout(spark, source))


def tier_distribution_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Courier-months per tier and month, and how many are paid the minimum."""
    return reports.tier_distribution_by_month(courier_month_tier(spark, source))


def courier_rename_report(spark: SparkSession, source: str) -> DataFrame:
    """Couriers whose snapshot name differs from the name frozen in the dimension."""
    return reports.courier_rename_report(read_table(spark, source, "couriers"), read_table(spark, source, "courier_dim"))


def duplicate_delivery_report(spark: SparkSession, source: str) -> DataFrame:
    """Deliveries staged more than once, with copies and versions."""
    return reports.duplicate_delivery_report(read_table(spark, source, "deliveries"))


def shared_order_timestamps(spark: SparkSession, source: str) -> DataFrame:
    """Order times shared by several distinct orders."""
    return reports.shared_order_timestamps(_orders(spark, source))


def month_crossing_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Deliveries completed in a later month than their order."""
    return reports.month_crossing_deliveries(deduplicate_deliveries(spark, source))


def multi_delivery_orders(spark: SparkSession, source: str) -> DataFrame:
    """Orders with more than one delivery."""
    return reports.multi_delivery_orders(deduplicate_deliveries(spark, source))


def courier_delivery_counts(spark: SparkSession, source: str) -> DataFrame:
    """Distinct deliveries and orders per courier key, showing skew."""
    return reports.courier_delivery_counts(deduplicate_deliveries(spark, source))


def ordered_page(spark: SparkSession, source: str, offset: int = 0, limit: int = 50, warehouse: str | None = None) -> DataFrame:
    """One slice of staged deliveries in the stable page order; a ``warehouse`` keeps their positions for later pages."""
    if warehouse:
        return refresh.staged_page(_warehouse(spark, source, warehouse, ["deliveries"]), offset, limit)
    return reports.ordered_page(read_table(spark, source, "deliveries"), offset, limit)


def touched_courier_months(spark: SparkSession, source: str) -> DataFrame:
    """Courier-months touched by newly landed deliveries and whether the ledger holds them."""
    new = staging.new_landed_deliveries(_landed(spark, source), read_table(spark, source, "deliveries"))
    return ledger.touched_courier_months(new, read_table(spark, source, "courier_ledger"), read_table(spark, source, "courier_dim"))


# --- streaming ------------------------------------------------------------------

def incremental_ingest(spark: SparkSession, source: str, warehouse: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed delivery pages into staged deliveries; returns the rows ingested."""
    wh = _warehouse(spark, source, warehouse, ["deliveries"])
    return streaming.incremental_ingest(spark, table_path(source, "feed_pages"), wh,
                                        max_files_per_trigger=max_files_per_trigger)


def streaming_page_quarantine(spark: SparkSession, source: str, warehouse: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch landed pages and record each rejected fetch once."""
    wh = _warehouse(spark, source, warehouse, [])
    return streaming.streaming_page_quarantine(spark, table_path(source, "feed_pages"), wh,
                                               max_files_per_trigger=max_files_per_trigger)


def streaming_ledger_refresh(spark: SparkSession, source: str, warehouse: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep courier monthly payouts current as staged deliveries stream in."""
    wh = _warehouse(spark, source, warehouse, [])
    return streaming.streaming_ledger_refresh(spark, table_path(source, "deliveries"), read_table(spark, source, "couriers"),
                                              wh, max_files_per_trigger=max_files_per_trigger)


def streaming_fact_load(spark: SparkSession, source: str, warehouse: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Load sales facts from staged deliveries read as a stream."""
    wh = _warehouse(spark, source, warehouse, ["courier_dim"])
    return streaming.streaming_fact_load(spark, table_path(source, "deliveries"), read_table(spark, source, "couriers"),
                                         wh, max_files_per_trigger=max_files_per_trigger)


def late_order_restatement(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Stage newly landed deliveries, then restate only the ledger months their new orders touch.

    New rows of orders that were already staged are ignored (facts are
    frozen); there is no lateness limit.
    """
    wh = _warehouse(spark, source, warehouse, ["deliveries", "courier_dim", "courier_ledger"], read_only=("couriers",))
    streaming.incremental_ingest(spark, table_path(source, "feed_pages"), wh)
    refresh.load_courier_dim(wh)
    return streaming.restate_late_orders(wh)


def resume_interrupted_refresh(spark: SparkSession, source: str, warehouse: str | None = None,
                               interrupted_after: str = "dm_timestamps") -> DataFrame:
    """Run a refresh that stops after ``interrupted_after``, then resume it to the end."""
    wh = _warehouse(spark, source, warehouse, list(SEED_TABLES))
    pages = read_table(spark, source, "feed_pages")
    run_id = uuid.uuid4().hex
    refresh.resumable_refresh(wh, pages, run_id, stop_after=interrupted_after)
    return refresh.resumable_refresh(wh, pages, run_id)


def ingest_lag_report(spark: SparkSession, source: str) -> DataFrame:
    """Per feed batch, how long after the order its deliveries were fetched."""
    first = staging.first_fetch_per_delivery(_landed(spark, source).accepted_deliveries())
    batches = read_table(spark, source, "feed_pages").select("page_id", "batch_id").distinct()
    return reports.ingest_lag_report(first.join(batches, "page_id"))


def courier_tier_changes(spark: SparkSession, source: str) -> DataFrame:
    """Months in which a courier's payout tier changed, and what that did to the payout."""
    return payout.courier_tier_changes(_orders(spark, source), read_table(spark, source, "couriers"))


def overlong_name_payouts(spark: SparkSession, source: str) -> DataFrame:
    """Payouts that the ledger cannot hold because of the length of the courier's name."""
    return payout.overlong_name_payouts(_orders(spark, source), read_table(spark, source, "couriers"))


def courier_delivery_times(spark: SparkSession, source: str) -> DataFrame:
    """Per courier and month, how long deliveries took: median, slow tail and longest."""
    return reports.courier_delivery_times(deduplicate_deliveries(spark, source))


def customer_retention(spark: SparkSession, source: str) -> DataFrame:
    """Of the addresses that first ordered in a month, how many ordered again in each later one."""
    return marts.customer_retention(deduplicate_deliveries(spark, source))


def hourly_courier_load(spark: SparkSession, source: str) -> DataFrame:
    """Per clock hour, orders placed, deliveries under way, their peak and the couriers busy with them."""
    return marts.hourly_courier_load(deduplicate_deliveries(spark, source))


def source_correction_impact(spark: SparkSession, source: str) -> DataFrame:
    """What the source's later corrections of loaded deliveries would change in each courier-month's pay."""
    landed = _landed(spark, source).accepted_deliveries()
    return marts.source_correction_impact(read_table(spark, source, "deliveries"), landed, read_table(spark, source, "couriers"))
