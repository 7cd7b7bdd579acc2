"""The gate that a table's new rows pass before they are written.

A load hands over its candidate rows with a ``reason``, null for rows that keep every rule.
The rows are written once to the scratch folder, kept rows and violations apart, and
counted during that write, unless they are stored already. Depending on the mode, a violation then stops the load before
anything reaches the table, or is set aside in the warehouse's quarantine while the rest
loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from dropledger.plans.warehouse import Warehouse
from dropledger.session import COMPRESSION, scratch_path

FAIL = "fail"
QUARANTINE = "quarantine"


class RuleViolation(ValueError):
    """Rows of ``table`` break its rules, and the load was told to stop."""

    def __init__(self, table: str, violations: int):
        super().__init__(f"{table}: {violations} rows break a rule; nothing was written")
        self.table = table
        self.violations = violations


def first_broken(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule a row breaks, null if it keeps all. A rule that is null for a row holds."""
    return F.coalesce(*[F.when(~ok, F.lit(name)) for name, ok in rules])


class Gate:
    """Checks the rows of one run's loads; ``violations`` counts them per table."""

    def __init__(self, wh: Warehouse, on_violation: str = QUARANTINE):
        if on_violation not in (FAIL, QUARANTINE):
            raise ValueError(f"on_violation must be {FAIL!r} or {QUARANTINE!r}")
        self.wh = wh
        self.on_violation = on_violation
        self.violations: dict[str, int] = {}

    def passed(self, table: str, rows: DataFrame, kept: bool = False, lookups: tuple[str, ...] = ()) -> DataFrame:
        """The candidate rows that may be written to ``table``, without ``reason``.

        In quarantine mode the others are added to the table's quarantine, with their
        reasons; in fail mode they raise ``RuleViolation``. ``kept`` rows come straight from
        a stored table, so they are read again instead of being written once more. Columns
        that the load has looked up, ``lookups``, stay out of the quarantine.
        """
        checked = rows.withColumn("held", F.col("reason").isNotNull())
        if kept:
            found = rows.agg(F.count("reason")).first()[0]
        else:
            folder, counts = scratch_path(self.wh.spark, f"checked-{table}"), Observation(f"violations of {table}")
            judged = checked.observe(counts, F.count("reason").alias("violations"))
            judged.write.option("compression", COMPRESSION).partitionBy("held").parquet(folder)
            found = counts.get.get("violations", 0)
            checked = self.wh.spark.read.schema(StructType([*rows.schema.fields, StructField("held", BooleanType())])).parquet(folder)
        self.violations[table] = found
        if found and self.on_violation == FAIL:
            raise RuleViolation(table, found)
        if found:
            held = checked.where("held").drop("held", *lookups)
            self.wh.append(QUARANTINE, table, held, held.schema)
        return checked.where("not held").drop("held", "reason")
