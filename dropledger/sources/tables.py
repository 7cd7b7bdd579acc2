"""Read tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dropledger import schemas

# Source tables a warehouse run reads, with their declared schemas.
SOURCE_SCHEMAS: dict[str, StructType] = {
    "feed_pages": schemas.FEED_PAGES,
    "deliveries": schemas.DELIVERIES,
    "couriers": schemas.SNAPSHOT,
    "restaurants": schemas.SNAPSHOT,
    "courier_dim": schemas.DM_COURIER,
    "courier_ledger": schemas.COURIER_LEDGER,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared columns and types."""
    df = spark.read.parquet(table_path(folder, name))
    schema = SOURCE_SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df
