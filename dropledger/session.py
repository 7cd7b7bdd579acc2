"""Session helpers: the shared scratch folder and lineage cuts.

Intermediate tables and scratch warehouses live under the folder the cluster
names in ``spark.checkpoint.dir`` (shared storage on a cluster), never in a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Codec of every table written; the keys are random text, which takes half the space of Spark's default codec.
COMPRESSION = "zstd"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Read from the context or from ``spark.checkpoint.dir``. A local session that
    names none gets a folder under its SQL warehouse folder; on a cluster that
    could be one machine's own disk, so there the setting is required.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            if not spark.sparkContext.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_dropledger_checkpoints"
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint folder."""
    return f"{checkpoint_dir(spark)}/dropledger/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new scratch folder and read it back.

    Unlike a checkpoint, a table of files has a known size, so Spark can decide to
    broadcast it when it plans a join, before it shuffles the other side.
    """
    folder = scratch_path(df.sparkSession, label)
    df.write.option("compression", COMPRESSION).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Cuts lineage, so a lost executor recomputes from the copy, and fixes the
    partitioning and row order that position-based ids depend on.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
