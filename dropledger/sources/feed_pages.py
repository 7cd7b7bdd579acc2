"""Landed API pages: decode, validate, quarantine and choose snapshot batches.

A landed page is one fetch of one page of a feed (``feed_pages`` rows). Its
body is parsed once, on the executors, each record into Spark's ``VARIANT`` type, which
keeps exact decimals, knows absent keys from JSON nulls and lets records bind
by key name. Each array element then becomes one row with its checks and
typed values. Everything downstream (quarantine, batch completeness, staging)
works from those rows or from a small per-page summary, never from the
driver.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropledger.config import (
    DELIVERY_FIELDS, FEED_COURIERS, FEED_DELIVERIES, FEED_RESTAURANTS, MONEY_BOUND,
    SNAPSHOT_FEEDS, SNAPSHOT_FIELDS,
)
from dropledger.functions.calendar import parse_source_timestamp
from dropledger.schemas import MONEY

# Keys each feed declares, and the keys a record of the feed must carry.
DECLARED_KEYS = {
    FEED_RESTAURANTS: SNAPSHOT_FIELDS,
    FEED_COURIERS: SNAPSHOT_FIELDS,
    FEED_DELIVERIES: DELIVERY_FIELDS,
}
REQUIRED_KEYS = {
    FEED_RESTAURANTS: SNAPSHOT_FIELDS,
    FEED_COURIERS: SNAPSHOT_FIELDS,
    FEED_DELIVERIES: ("order_id", "order_ts", "delivery_id", "courier_id", "address", "delivery_ts"),
}
# Delivery keys that must be JSON strings; business keys of the snapshots likewise.
STRING_KEYS = {
    FEED_RESTAURANTS: ("_id",),
    FEED_COURIERS: ("_id",),
    FEED_DELIVERIES: ("order_id", "delivery_id", "courier_id", "address"),
}
TIMESTAMP_KEYS = ("order_ts", "delivery_ts")
MONEY_KEYS = ("sum", "tip_sum")

PAGE_META = ["page_id", "feed", "batch_id", "page_no", "fetched_at"]
_INTEGER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT)$|^DECIMAL\(\d+,0\)$"
_MONEY_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT)$|^DECIMAL\(\d+,[012]\)$"
_MONEY_STRING = r"^-?\d+(\.\d{1,2})?$"


def _by_feed(values: dict[str, Column], default: Column | None = None) -> Column:
    expr = None
    for feed, value in values.items():
        expr = F.when(F.col("feed") == feed, value) if expr is None else expr.when(F.col("feed") == feed, value)
    return expr.otherwise(default) if default is not None else expr


ALL_KEYS = tuple(dict.fromkeys(SNAPSHOT_FIELDS + DELIVERY_FIELDS))


def _val(key: str) -> Column:
    return F.col("_m").getItem(key)


def _variant_get(key: str, sql_type: str) -> Column:
    return F.call_function("try_variant_get", _val(key), F.lit("$"), F.lit(sql_type))


def key_columns() -> list[Column]:
    """Per declared key, evaluated once per record: JSON type, text, JSON-null flag, exact decimals."""
    cols = []
    for k in ALL_KEYS:
        cols += [
            F.call_function("schema_of_variant", _val(k)).alias(f"_t_{k}"),
            _variant_get(k, "string").alias(f"_s_{k}"),
            F.coalesce(F.call_function("is_variant_null", _val(k)), F.lit(False)).alias(f"_n_{k}"),
        ]
    for k in ("sum", "tip_sum"):
        cols += [_variant_get(k, "decimal(38,2)").alias(f"_d_{k}"), _variant_get(k, "double").alias(f"_f_{k}")]
    cols.append(_variant_get("rate", "decimal(38,0)").alias("_d_rate"))
    return cols


def _type(key: str) -> Column:
    return F.col(f"_t_{key}")


def _has(key: str) -> Column:
    return F.array_contains(F.col("_keys"), key)


def _is_json_null(key: str) -> Column:
    return F.col(f"_n_{key}")


def _string_value(key: str) -> Column:
    return F.when(_type(key) == "STRING", F.col(f"_s_{key}"))


def _money_value(key: str) -> Column:
    """Exact decimal of a JSON number or numeric string; NULL when it is neither or has >2 decimals."""
    t, text, exact = _type(key), F.col(f"_s_{key}"), F.col(f"_d_{key}")
    number = F.when(t.rlike(_MONEY_NUMBER_TYPE), exact)
    exact_double = F.when((t == "DOUBLE") & (exact.cast("double") == F.col(f"_f_{key}")), exact)
    from_text = F.when((t == "STRING") & text.rlike(_MONEY_STRING), text.try_cast("decimal(38,2)"))
    value = F.coalesce(number, exact_double, from_text)
    return F.when(F.abs(value) < F.lit(MONEY_BOUND).cast("decimal(38,2)"), value.cast(MONEY))


def _rate_value() -> Column:
    whole = F.when(_type("rate").rlike(_INTEGER_TYPE), F.col("_d_rate"))
    return F.when(whole.between(-(2**31), 2**31 - 1), whole.cast("int"))


def body_records(body: Column) -> Column:
    """The elements of a JSON array, each its own ``VARIANT``; NULL if the body is no JSON array.

    A single ``VARIANT`` holds at most 128 MiB. Parsed one by one, only a record is held to
    that, not the body.
    """
    return F.from_json(body, "array<variant>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def parse_pages(pages: DataFrame) -> DataFrame:
    """Page rows with the parsed array of records (``_records``) and the page-level reason.

    ``_page_reason``: 'no_response' (no HTTP status), 'http_error' (status not
    200), 'bad_json' (no body, unparseable, or not a JSON array), else NULL.
    """
    ok_status = F.col("http_status") == 200
    records = body_records(F.when(ok_status, F.col("body")))
    out = pages.select(*PAGE_META, "http_status", records.alias("_records"))
    reason = (
        F.when(F.col("http_status").isNull(), F.lit("no_response"))
        .when(F.col("http_status") != 200, F.lit("http_error"))
        .when(F.col("_records").isNull(), F.lit("bad_json"))
    )
    return out.withColumn("_page_reason", reason)


def spread(pages: DataFrame) -> DataFrame:
    """Hash-distribute pages over the cluster when they arrive in fewer partitions than cores.

    Parsing is the costly step; a few large landed files would otherwise be
    parsed by a few tasks.
    """
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < cores:
        return pages.repartition(cores, "page_id")
    return pages


def exploded_pages(pages: DataFrame) -> DataFrame:
    """Every fetch parsed once: one row per array element, or one row with NULL ``record_no``.

    Carries the page metadata and the page-level reason; rows with an element
    carry its ``map<string,variant>`` form (``_m``, NULL when not an object).
    """
    parsed = parse_pages(spread(pages))
    rows = parsed.select(*PAGE_META, "_page_reason", F.posexplode_outer("_records").alias("record_no", "_e"))
    as_map = F.call_function("try_variant_get", F.col("_e"), F.lit("$"), F.lit("map<string,variant>"))
    return rows.select(
        *PAGE_META, "_page_reason", F.col("record_no").cast("int").alias("record_no"), as_map.alias("_m")
    )


def record_analysis(pages: DataFrame, exploded: DataFrame | None = None) -> DataFrame:
    """One row per array element of every fetch with status 200 and an array body.

    Carries the page metadata, ``record_no`` (0-based), the check result
    (``status``, ``reason``, ``extra_keys``), which money keys were omitted,
    and the typed values of the element. Fetches without elements keep one
    row with NULL ``record_no`` and ``status``, so the per-fetch summary needs
    no second parse. Materialise the result before filtering on its checks:
    the rule expressions are large, and re-inlining them into filters costs
    the optimizer dearly.
    """
    exploded = exploded if exploded is not None else exploded_pages(pages)
    elements = exploded.select(
        *PAGE_META, "_page_reason", "record_no", "_m",
        F.coalesce(F.map_keys("_m"), F.array().cast("array<string>")).alias("_keys"), *key_columns(),
    )

    declared = _by_feed({f: F.array(*[F.lit(k) for k in ks]) for f, ks in DECLARED_KEYS.items()},
                        F.array().cast("array<string>"))
    missing = _by_feed({f: _any(~_has(k) for k in ks) for f, ks in REQUIRED_KEYS.items()}, F.lit(False))
    null_value = _by_feed(
        {
            f: _any([_is_json_null(k) for k in ks] + ([_is_json_null(k) for k in MONEY_KEYS] if f == FEED_DELIVERIES else []))
            for f, ks in REQUIRED_KEYS.items()
        },
        F.lit(False),
    )
    delivery_bad = _any(
        [_type(k) != "STRING" for k in STRING_KEYS[FEED_DELIVERIES]]
        + [parse_source_timestamp(_string_value(k)).isNull() for k in TIMESTAMP_KEYS]
        + [_has("rate") & ~_is_json_null("rate") & _rate_value().isNull()]
        + [_has(k) & _money_value(k).isNull() for k in MONEY_KEYS]
    )
    snapshot_bad = _any([_type("_id") != "STRING", _has("name") & ~_is_json_null("name") & (_type("name") != "STRING")])
    bad_value = _by_feed(
        {FEED_RESTAURANTS: snapshot_bad, FEED_COURIERS: snapshot_bad, FEED_DELIVERIES: delivery_bad},
        F.lit(False),
    )
    reason = (
        F.when(F.col("_m").isNull(), F.lit("not_object"))
        .when(missing, F.lit("missing_key"))
        .when(null_value, F.lit("null_value"))
        .when(bad_value, F.lit("bad_value"))
    )
    is_delivery = F.col("feed") == FEED_DELIVERIES
    is_snapshot = F.col("feed").isin(*SNAPSHOT_FEEDS)
    values = [
        F.when(is_snapshot, _string_value("_id")).alias("_id"),
        F.when(is_snapshot, _string_value("name")).alias("name"),
        F.when(is_delivery, _string_value("order_id")).alias("order_id"),
        F.when(is_delivery, parse_source_timestamp(_string_value("order_ts"))).alias("order_ts"),
        *[F.when(is_delivery, _string_value(k)).alias(k) for k in ("delivery_id", "courier_id", "address")],
        F.when(is_delivery, parse_source_timestamp(_string_value("delivery_ts"))).alias("delivery_ts"),
        F.when(is_delivery, _rate_value()).alias("rate"),
        *[
            F.when(is_delivery, F.when(_has(k), _money_value(k)).otherwise(F.lit(0).cast(MONEY))).alias(k)
            for k in MONEY_KEYS
        ],
    ]
    omitted = F.filter(F.array(*[F.lit(k) for k in MONEY_KEYS]), lambda k: ~F.array_contains(F.col("_keys"), k))
    element = F.col("record_no").isNotNull()
    return elements.select(
        *PAGE_META,
        "_page_reason",
        "record_no",
        F.col("_m").isNotNull().alias("is_object"),
        F.when(element, F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))).alias("status"),
        reason.alias("reason"),
        F.array_sort(F.array_except(F.col("_keys"), declared)).alias("extra_keys"),
        F.when(is_delivery & F.col("_m").isNotNull(), omitted).alias("omitted_keys"),
        *values,
    )


def _any(conditions: Iterable[Column]) -> Column:
    out = None
    for c in conditions:
        c = F.coalesce(c, F.lit(False))
        out = c if out is None else (out | c)
    return out if out is not None else F.lit(False)


def schema_drift_guard(records: DataFrame) -> DataFrame:
    """Accept or reject every landed record, with the first failing reason and its extra keys."""
    return records.select("page_id", "record_no", "feed", "status", "reason", "extra_keys")


RECORD_COLUMNS = [
    "page_id", "record_no", "feed", "batch_id", "fetched_at", "_id", "name", *DELIVERY_FIELDS,
]


def decode_feed_pages(records: DataFrame) -> DataFrame:
    """Typed rows of every accepted record, bound by key name with declared defaults."""
    return records.where(F.col("status") == "accepted").select(*RECORD_COLUMNS)


def unknown_field_report(records: DataFrame) -> DataFrame:
    """Keys sent by the source that the feed does not declare, with counts and first page."""
    keys = records.where(F.col("is_object")).select("feed", "page_id", F.explode("extra_keys").alias("key_name"))
    return keys.groupBy("feed", "key_name").agg(
        F.count("*").alias("records"), F.min("page_id").alias("first_page_id")
    )


def omitted_field_defaults(records: DataFrame) -> DataFrame:
    """Accepted delivery records whose amount or tip key was omitted and defaulted to 0.00."""
    accepted = records.where((F.col("status") == "accepted") & (F.col("feed") == FEED_DELIVERIES))
    return accepted.select(
        "page_id", "record_no", F.explode("omitted_keys").alias("field_name"), "delivery_id"
    )


def page_summary(analysed: DataFrame) -> DataFrame:
    """One small row per fetch: metadata, reject reason, rejected and object element counts."""
    per_page = analysed.groupBy(*PAGE_META, "_page_reason").agg(
        F.count_if(F.col("status") == "rejected").cast("long").alias("_bad"),
        F.count_if(F.col("is_object") & F.col("record_no").isNotNull()).cast("long").alias("objects"),
    )
    reason = F.coalesce(F.col("_page_reason"), F.when(F.col("_bad") > 0, F.lit("bad_record")))
    return per_page.select(
        *PAGE_META,
        reason.alias("reason"),
        F.when(F.col("_page_reason").isNull(), F.col("_bad")).otherwise(F.lit(0).cast("long")).alias("bad_records"),
        "objects",
    )


def page_quarantine(summary: DataFrame) -> DataFrame:
    """Every rejected fetch with its first reason; accepted fetches give no row."""
    return summary.where(F.col("reason").isNotNull()).select(
        "page_id", "feed", "batch_id", "page_no", "reason", "bad_records"
    )


def last_fetches(summary: DataFrame) -> DataFrame:
    """The fetch that counts for each (feed, batch, page): latest ``fetched_at``, then highest id."""
    w = Window.partitionBy("feed", "batch_id", "page_no").orderBy(F.desc("fetched_at"), F.desc("page_id"))
    return summary.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def batch_status(summary: DataFrame) -> DataFrame:
    """Per feed and batch: pages, rejected pages, records, completeness and the chosen snapshot.

    A batch is complete when no last fetch is rejected and it holds at least
    one record. Only the complete snapshot batch with the highest id is
    chosen, so a failed or partial batch never replaces a staged snapshot.
    """
    last = last_fetches(summary)
    per_batch = last.groupBy("feed", "batch_id").agg(
        F.countDistinct("page_no").alias("pages"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected_pages"),
        F.sum(F.when(F.col("reason").isNull(), F.col("objects")).otherwise(0)).alias("records"),
    )
    complete = (F.col("rejected_pages") == 0) & (F.col("records") > 0)
    best = F.max(F.when(complete, F.col("batch_id"))).over(Window.partitionBy("feed"))
    chosen = F.col("feed").isin(*SNAPSHOT_FEEDS) & complete & (F.col("batch_id") == best)
    return per_batch.select(
        "feed", "batch_id", F.col("pages").cast("long"), F.col("rejected_pages").cast("long"),
        F.col("records").cast("long"), complete.alias("complete"), F.coalesce(chosen, F.lit(False)).alias("chosen"),
    )


def batch_records(records: DataFrame, summary: DataFrame, feed: str, batch_ids: DataFrame) -> DataFrame:
    """Accepted records of the last fetches of the given batches of ``feed``."""
    last = last_fetches(summary.where(F.col("feed") == feed)).where(F.col("reason").isNull())
    pages = last.join(batch_ids, "batch_id", "left_semi").select("page_id")
    return records.where((F.col("feed") == feed) & (F.col("status") == "accepted")).join(
        pages, "page_id", "left_semi"
    )


def accepted_fetch_records(records: DataFrame, summary: DataFrame, feed: str) -> DataFrame:
    """Accepted records of ``feed`` from fetches that page quarantine accepts."""
    ok_pages = summary.where((F.col("feed") == feed) & F.col("reason").isNull()).select("page_id")
    return records.where((F.col("feed") == feed) & (F.col("status") == "accepted")).join(
        ok_pages, "page_id", "left_semi"
    )


def raw_history(pages: DataFrame, batch: int | None = None) -> DataFrame:
    """Courier and restaurant records exactly as received, per feed, batch and page.

    Uses the last fetch of each page; a page whose body is not a JSON array
    contributes nothing; non-object elements are skipped. ``_id`` and ``name``
    are the JSON strings as sent, NULL when absent, null or not strings.
    """
    snap = pages.where(F.col("feed").isin(*SNAPSHOT_FEEDS))
    if batch is not None:
        snap = snap.where(F.col("batch_id") == batch)
    w = Window.partitionBy("feed", "batch_id", "page_no").orderBy(F.desc("fetched_at"), F.desc("page_id"))
    meta = snap.select(*PAGE_META).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    last = snap.join(meta.select("page_id"), "page_id", "left_semi")
    el = last.select("feed", "batch_id", "page_no", F.posexplode(body_records(F.col("body"))).alias("record_no", "_e"))
    as_map = F.call_function("try_variant_get", F.col("_e"), F.lit("$"), F.lit("map<string,variant>"))
    el = el.select("feed", "batch_id", "page_no", F.col("record_no").cast("int"), as_map.alias("_m"))
    el = el.where(F.col("_m").isNotNull())

    def text(key: str) -> Column:
        is_string = F.call_function("schema_of_variant", _val(key)) == "STRING"
        return F.when(is_string, _variant_get(key, "string"))

    return el.select("feed", "batch_id", "page_no", "record_no", text("_id").alias("_id"), text("name").alias("name"))
