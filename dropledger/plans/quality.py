"""Declared data-quality rules as jobs that return the offending rows.

Parquet enforces no constraint, so every rule of the warehouse model (not
null, value ranges, unique keys, foreign keys, type bounds) is a query run
before a write. Each check makes one pass over its table; groupings
aggregate before they join, so a hot key never meets a shuffle join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropledger.config import MAX_NAME_LENGTH, MAX_YEAR, MIN_YEAR, MONEY_BOUND
from dropledger.schemas import LEDGER_COLUMNS, LEDGER_MEASURES, LEDGER_MONEY

# Columns that must not be NULL, per table.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "deliveries": ["order_id", "order_ts", "delivery_id", "courier_id", "address", "delivery_ts", "sum", "tip_sum"],
    "couriers": ["_id", "name"],
    "restaurants": ["_id", "name"],
    "courier_dim": ["id", "object_id", "courier_name"],
    "courier_ledger": LEDGER_COLUMNS,
}

# Keys that must identify one row: (table, key columns).
UNIQUE_KEYS: list[tuple[str, list[str]]] = [
    ("couriers", ["_id"]),
    ("restaurants", ["_id"]),
    ("deliveries", ["delivery_id"]),
    ("courier_dim", ["id"]),
    ("courier_dim", ["object_id"]),
    ("courier_ledger", ["id"]),
    ("courier_ledger", ["courier_id", "settlement_year", "settlement_month"]),
]

# Foreign keys: (relation name, child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("deliveries.courier_id->couriers._id", "deliveries", "courier_id", "couriers", "_id"),
    ("courier_ledger.courier_id->courier_dim.id", "courier_ledger", "courier_id", "courier_dim", "id"),
]

# Name columns bounded by the ledger's name length: (table, column, row key column).
NAME_COLUMNS = [
    ("couriers", "name", "_id"),
    ("courier_dim", "courier_name", "id"),
    ("courier_ledger", "courier_name", "id"),
]
MONEY_COLUMNS = [("deliveries", c, "delivery_id") for c in ("sum", "tip_sum")] + [
    ("courier_ledger", c, "id") for c in LEDGER_MONEY
]


def _text(c: Column) -> Column:
    return c.cast("string")


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every required column, zero counts included; one pass per table."""
    out = None
    for table, columns in REQUIRED_COLUMNS.items():
        df = tables[table]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])
        rows = counts.select(F.lit(table).alias("table_name"), F.inline(pairs))
        out = rows if out is None else out.unionByName(rows)
    return out.select("table_name", "column_name", F.col("null_rows").cast("long"))


def _failed_rules(df: DataFrame, table: str, key: Column, rules: list[tuple[str, Column]]) -> DataFrame:
    failed = F.array(*[F.when(~F.coalesce(ok, F.lit(True)), F.lit(rule)) for rule, ok in rules])
    return df.select(
        F.lit(table).alias("table_name"), F.explode(F.array_compact(failed)).alias("rule"), _text(key).alias("row_key")
    )


def range_rules() -> dict[str, list[tuple[str, Column]]]:
    """Per table, each value range's rule and the condition that holds for good values."""
    d_rules = [
        ("sum_nonnegative", F.col("sum") >= 0),
        ("tip_sum_nonnegative", F.col("tip_sum") >= 0),
        ("rate_nonnegative", F.col("rate") >= 0),
        ("order_year", F.year("order_ts").between(MIN_YEAR, MAX_YEAR)),
    ]
    l_rules = [(f"{c}_nonnegative", F.col(c) >= 0) for c in LEDGER_MEASURES] + [
        ("settlement_year", F.col("settlement_year").between(MIN_YEAR, MAX_YEAR)),
        ("settlement_month", F.col("settlement_month").between(1, 12)),
    ]
    return {"deliveries": d_rules, "courier_ledger": l_rules}


def check_range(deliveries: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per violating row and rule; NULL passes and ratings have no upper bound."""
    rules = range_rules()
    return _failed_rules(deliveries, "deliveries", F.col("delivery_id"), rules["deliveries"]).unionByName(
        _failed_rules(ledger, "courier_ledger", F.col("id"), rules["courier_ledger"])
    )


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values found in more than one row, with row and distinct-version counts."""
    out = None
    for table, key in UNIQUE_KEYS:
        df = tables[table]
        value = _text(F.col(key[0])) if len(key) == 1 else F.concat_ws("|", *[_text(F.col(k)) for k in key])
        grouped = repeated_key_versions(df, key)
        rows = grouped.select(
            F.lit(table).alias("table_name"), F.lit(",".join(key)).alias("key_name"), value.alias("key_value"),
            F.col("rows").cast("long"), F.col("versions").cast("long"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def repeated_key_versions(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values in more than one row, with their row count and distinct full versions.

    Rows are counted per key first (a map-side partial count, keys only);
    distinct versions are then counted over the rows of repeated keys alone,
    fetched with a semi join, so unique rows never cross a shuffle whole.
    """
    counts = df.groupBy(*key).agg(F.count("*").alias("rows")).where(F.col("rows") > 1)
    keys = counts.select(*[F.col(k).alias(f"_k_{k}") for k in key])
    same_key = [df[k].eqNullSafe(keys[f"_k_{k}"]) for k in key]
    repeated = df.join(keys, same_key, "left_semi")
    versions = repeated.groupBy(*key).agg(F.count_distinct(F.struct(*df.columns)).alias("versions"))
    v = versions.select(*[F.col(k).alias(f"_v_{k}") for k in key], "versions")
    j = counts.join(v, [counts[k].eqNullSafe(v[f"_v_{k}"]) for k in key], "inner")
    return j.select(*key, "rows", "versions")


def check_foreign_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-NULL child values without a parent, with the child rows carrying each."""
    out = None
    for relation, child, c_col, parent, p_col in FOREIGN_KEYS:
        counts = tables[child].where(F.col(c_col).isNotNull()).groupBy(F.col(c_col).alias("_v")).agg(
            F.count("*").alias("rows")
        )
        parents = tables[parent].select(F.col(p_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
        orphans = counts.join(parents, "_v", "left_anti")
        rows = orphans.select(
            F.lit(relation).alias("relation"), _text(F.col("_v")).alias("child_value"), F.col("rows").cast("long")
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def check_type_bounds(tables: dict[str, DataFrame]) -> DataFrame:
    """Names longer than the ledger allows (code points) and money beyond numeric(14,2)."""
    out = None
    for table, column, key in NAME_COLUMNS:
        df = tables[table]
        n = F.char_length(F.col(column))
        rows = df.where(n > MAX_NAME_LENGTH).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), _text(F.col(key)).alias("row_key"),
            n.cast("int").alias("length"),
        )
        out = rows if out is None else out.unionByName(rows)
    for table, column, key in MONEY_COLUMNS:
        df = tables[table]
        rows = df.where(F.abs(F.col(column)) >= F.lit(MONEY_BOUND)).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), _text(F.col(key)).alias("row_key"),
            F.lit(None).cast("int").alias("length"),
        )
        out = out.unionByName(rows)
    return out


def row_rule_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of every rule that a row can break by itself, counted in one pass per table."""
    broken = {table: {f"not_null:{c}": F.col(c).isNull() for c in columns} for table, columns in REQUIRED_COLUMNS.items()}
    for table, rules in range_rules().items():
        broken[table] |= {rule: ~ok for rule, ok in rules}
    for table, column, _ in NAME_COLUMNS:
        broken[table][f"max_length:{column}"] = F.char_length(column) > MAX_NAME_LENGTH
    for table, column, _ in MONEY_COLUMNS:
        broken[table][f"money_bound:{column}"] = F.abs(column) >= F.lit(MONEY_BOUND)
    out = []
    for table, rules in broken.items():
        counts = tables[table].agg(*[F.count_if(bad).alias(f"n{i}") for i, bad in enumerate(rules.values())])
        pairs = F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(f"n{i}").alias("violations")) for i, rule in enumerate(rules)])
        out.append(counts.select(F.lit(table).alias("table_name"), F.inline(pairs)))
    return reduce(DataFrame.unionByName, out)


def quality_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts per table and rule across every check; rules without violations give no row.

    Each table is read once for all rules on single rows, and once more per unique and foreign key.
    """
    counts = [row_rule_counts(tables)]
    for table, key in UNIQUE_KEYS:
        repeated = tables[table].groupBy(*key).agg(F.count("*").alias("rows")).where("rows > 1").agg(F.sum("rows").alias("violations"))
        counts.append(repeated.select(F.lit(table).alias("table_name"), F.lit(f"unique:{','.join(key)}").alias("rule"), "violations"))
    child_table = F.split(F.col("relation"), r"\.").getItem(0)
    counts.append(check_foreign_key(tables).groupBy(
        child_table.alias("table_name"), F.concat(F.lit("fk:"), "relation").alias("rule")
    ).agg(F.sum("rows").alias("violations")))
    out = reduce(DataFrame.unionByName, counts)
    return out.select("table_name", "rule", F.col("violations").cast("long")).where(F.col("violations") > 0)
