"""The layered warehouse store: staging, detail and mart tables as Parquet folders.

Layout under one root folder: ``stg/<table>``, ``dds/<table>``,
``cdm/<table>`` (the ledger partitioned by settlement year and month), plus
``raw/feed_pages`` (landed pages by feed and batch) and ``quarantine/<name>``.
Each table's folder holds numbered versions (``v1``, ``v2``, ...), of which the
latest complete one counts. Writes are Spark writes: append for insert-only
tables, a new version for staged snapshots, dynamic partition overwrite for the
ledger's touched months. Every append to staged deliveries is a partition of its
own, numbered, so that a later step can read just what is new. One writer per
warehouse is assumed, and old versions are left for the owner of the warehouse to
remove.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from dropledger import schemas
from dropledger.session import COMPRESSION, materialize, scratch_path
from dropledger.sources.tables import conform, read_table

# Where each input table of a source folder lives in the warehouse.
SEED_TABLES = {
    "deliveries": ("stg", "deliveries"),
    "couriers": ("stg", "couriers"),
    "restaurants": ("stg", "restaurants"),
    "courier_dim": ("dds", "dm_courier"),
    "courier_ledger": ("cdm", "dm_courier_ledger"),
}


class Warehouse:
    """Tables of one warehouse root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.attached: dict[tuple[str, str], tuple[str, str]] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse under the session's checkpoint folder."""
        return cls(spark, scratch_path(spark, label))

    # --- paths and schemas ---------------------------------------------------

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    @staticmethod
    def schema(layer: str, name: str) -> StructType:
        return schemas.LAYERS[layer][name]

    def exists(self, layer: str, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path(layer, name))
        return bool(p.getFileSystem(conf).exists(p))

    def versions(self, layer: str, name: str) -> list[int]:
        """Numbers of a table's complete versions, ascending."""
        if not self.exists(layer, name):
            return []
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(self.path(layer, name))
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = [f.getPath() for f in fs.listStatus(folder) if f.getPath().getName().startswith("v")]
        return sorted(int(p.getName()[1:]) for p in found if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))

    def data(self, layer: str, name: str) -> str:
        """Folder of a table's latest complete version (of the first one for a new table)."""
        return f"{self.path(layer, name)}/v{max(self.versions(layer, name), default=1)}"

    # --- reads ---------------------------------------------------------------

    def read(self, layer: str, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table; an attached source table stands in for one never written, else it reads empty.

        Spark knows that a table never written is empty, so joins with it cost nothing.
        """
        schema = schema or self.schema(layer, name)
        written = bool(self.versions(layer, name))
        if (layer, name) in self.attached and (not written or name in schemas.NUMBERED):
            folder, table = self.attached[(layer, name)]
            source = conform(read_table(self.spark, folder, table), schema)
            return source.unionByName(self._stored(layer, name, schema)) if written else source
        return self._stored(layer, name, schema) if written else self.spark.createDataFrame([], schema).limit(0)

    def _stored(self, layer: str, name: str, schema: StructType) -> DataFrame:
        return conform(self.spark.read.schema(schema).parquet(self.data(layer, name)), schema)

    def latest_load(self, layer: str, name: str) -> tuple[int, int]:
        """Version of a numbered table and the number of its last load, (0, 0) before the first."""
        if not self.versions(layer, name):
            return 0, 0
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(self.data(layer, name))
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in fs.listStatus(folder)]
        return max(self.versions(layer, name)), max((int(n.split("=")[1]) for n in names if n.startswith("_load=")), default=0)

    def loaded_after(self, layer: str, name: str, load: tuple[int, int]) -> DataFrame:
        """Rows of a numbered table that came after ``load``; all rows if the table was replaced since.

        Rows of an attached source table were there before the first load.
        """
        version, number = load
        latest = self.latest_load(layer, name)[0]
        if not version and (layer, name) in self.attached:
            version = latest
        if version != latest:
            return self.read(layer, name)
        schema = self.schema(layer, name)
        if not version:
            return self.spark.createDataFrame([], schema)
        return conform(self.spark.read.schema(StructType([*schema.fields, StructField("_load", IntegerType())])).parquet(self.data(layer, name)).where(F.col("_load") > number), schema)

    # --- writes --------------------------------------------------------------

    def append(self, layer: str, name: str, df: DataFrame, schema: StructType | None = None) -> None:
        schema = schema or self.schema(layer, name)
        rows, parts = conform(df, schema), schemas.PARTITIONING.get(name)
        if name in schemas.NUMBERED:
            rows, parts = rows.withColumn("_load", F.lit(self.latest_load(layer, name)[1] + 1)), ["_load"]
        writer = rows.write.mode("append").option("compression", COMPRESSION)
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(self.data(layer, name))

    def overwrite(self, layer: str, name: str, df: DataFrame, schema: StructType | None = None) -> None:
        """Replace a whole table; ``df`` may read the table it replaces.

        The rows become a new version, which counts once it is complete. Until
        then, and if the write stops midway, readers see the old one.
        """
        schema = schema or self.schema(layer, name)
        version = max(self.versions(layer, name), default=0) + 1
        rows, parts = conform(df, schema), schemas.PARTITIONING.get(name)
        if name in schemas.NUMBERED:
            rows, parts = rows.withColumn("_load", F.lit(1)), ["_load"]
        writer = rows.write.mode("overwrite").option("compression", COMPRESSION)
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(f"{self.path(layer, name)}/v{version}")
        self.attached.pop((layer, name), None)

    def overwrite_partitions(self, layer: str, name: str, df: DataFrame, schema: StructType | None = None) -> None:
        """Replace only the partitions ``df`` has rows for (dynamic partition overwrite)."""
        schema, parts = schema or self.schema(layer, name), schemas.PARTITIONING[name]
        if not self.versions(layer, name):
            return self.overwrite(layer, name, df, schema)
        fixed = materialize(conform(df, schema))
        (
            fixed.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", COMPRESSION)
            .partitionBy(*parts)
            .parquet(self.data(layer, name))
        )

    # --- setup ---------------------------------------------------------------

    def create_layers(self, reset: bool = False) -> DataFrame:
        """Create every declared table (empty) if missing; with ``reset``, empty them all.

        Returns one row per table: layer, name, number of columns and of rows. A
        reset also forgets which facts the ledger has seen.
        """
        counts = []
        for layer, tables in schemas.LAYERS.items():
            for name, schema in tables.items():
                if reset or not (self.versions(layer, name) or (layer, name) in self.attached):
                    self.overwrite(layer, name, self.spark.createDataFrame([], schema))
                table = F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.lit(len(schema.fields)).alias("columns")
                counts.append(self.read(layer, name).agg(F.count("*").alias("rows")).select(*table, "rows"))
        if reset:
            self.spark.createDataFrame([(0,)], "fact_id long").write.mode("overwrite").parquet(self.path("meta", "ledger_watermark"))
        return reduce(DataFrame.unionByName, counts)

    def attach(self, source: str, tables: list[str]) -> "Warehouse":
        """Read input tables of a source folder in place, while this object is in use.

        Nothing is copied. Rows appended to staged deliveries are kept beside the
        source's. A write to any other attached table would start a new warehouse
        table without the source rows, so seed tables that are written.
        """
        for t in tables:
            self.attached[SEED_TABLES[t]] = (source, t)
        return self

    def seed(self, source: str, tables: list[str] | None = None) -> "Warehouse":
        """Load input tables of a source folder into their warehouse places, once.

        Used to start a warehouse from existing staging, dimension and ledger
        tables; a table already present in the warehouse is left alone.
        """
        for t in (list(SEED_TABLES) if tables is None else tables):
            layer, name = SEED_TABLES[t]
            if not self.versions(layer, name):
                self.append(layer, name, read_table(self.spark, source, t))
        return self

    # --- common lookups ------------------------------------------------------

    def max_id(self, layer: str, name: str) -> int:
        row = self.read(layer, name).agg(F.max("id").alias("m")).first()
        return 0 if row is None or row["m"] is None else int(row["m"])
