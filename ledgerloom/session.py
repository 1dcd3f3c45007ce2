"""Spark session settings the jobs are tuned for, and shared run helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Settings every job relies on. Adaptive execution re-plans joins from
#: runtime sizes, coalesces small shuffle partitions and splits skewed ones.
SESSION_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ledgerloom") -> SparkSession:
    """A local session with the job settings, for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Jobs write their tables and stream progress below it. Where a local
    session names none, a new local folder is made and set for the rest of
    the session; on a cluster that is an error, as executors don't share
    local folders.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return spark.sparkContext.getCheckpointDir()


def fresh_path(base: str, name: str) -> str:
    """A new, unused folder name below `base` for one run's output."""
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    Cuts the lineage at a table that every executor can reach, so losing an
    executor never repeats the work before it.
    """
    spark = df.sparkSession
    path = fresh_path(checkpoint_dir(spark), name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int, source: DataFrame | None = None) -> DataFrame:
    """Broadcast a configuration table after checking it has at most `max_rows` rows.

    ``source``, when given, is the stored table ``df`` is derived from with
    no more rows than it; counting the source rather than ``df`` keeps the
    check to one scan of a small file instead of running ``df``'s plan twice.
    A larger table is returned without the hint, so the planner falls back
    to a shuffle join sized from runtime statistics.
    """
    measured = df if source is None else source
    n = measured.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def with_fixed_rows(df: DataFrame, fixed: DataFrame) -> DataFrame:
    """Each row of ``df`` repeated once per row of a fixed table, with its columns.

    ``fixed`` is configuration that does not grow with the data (a report
    layout, a rule list). A scalar subquery packs its rows into one array
    when the query runs, and each row of ``df`` is exploded with it, so no
    join and no shuffle of ``df`` is needed, and ``df`` keeps its
    partitioning.
    """
    packed = fixed.agg(F.collect_list(F.struct(*fixed.columns)).alias("rows")).scalar()
    return df.withColumn("_fixed", packed).select(*df.columns, F.inline("_fixed"))
