"""Read the stored tables with their fixed schemas, and locate job output."""
from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tasador import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its fixed schema.

    Tables are stored as ``<data_dir>/<name>.parquet``. The schema is given,
    never inferred, so a drifting file fails loudly instead of re-typing.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def output_root(spark: SparkSession) -> str:
    """Shared folder where jobs write their tables.

    Uses ``spark.tasador.output.dir`` when set, else a folder under the
    cluster's ``spark.checkpoint.dir``. Only a local session may fall back to
    a fresh scratch folder; on a cluster the setting is required, because a
    machine-local folder is invisible to other executors.
    """
    configured = spark.conf.get("spark.tasador.output.dir", None)
    if configured:
        return configured.rstrip("/")
    checkpoint = ensure_checkpoint_dir(spark)
    return f"{checkpoint.rstrip('/')}/tasador"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; jobs write tables and "
            "checkpoints there"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tasador-"))
    return sc.getCheckpointDir()


def job_path(spark: SparkSession, *parts: str) -> str:
    """Path of a job's output table under :func:`output_root`."""
    return "/".join([output_root(spark), *parts])


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python can read a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)


def materialize(df: DataFrame, name: str, partition: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared checkpoint folder and
    read it back, cutting the lineage.

    Later readers scan stored columns (with column pruning and filter
    pushdown) instead of recomputing the plan, and a lost executor recovers
    from the stored table. Each call writes a new folder of its own, with one
    subfolder for each value of ``partition`` if that column is given.
    """
    spark = df.sparkSession
    path = job_path(spark, "stages", f"{name}-{uuid.uuid4().hex}")
    # Else every task would write a file for each value.
    rows = df.hint("rebalance", partition) if partition else df
    rows.write.parquet(path, partitionBy=partition)
    return spark.read.schema(df.schema).parquet(path)
