"""Spark session and shared scratch locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from .sources import storage

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "sysvault", **conf) -> SparkSession:
    """A session with the settings the loader relies on (UTC session zone, AQE)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by spark.checkpoint.dir.

    Jobs put their working tables and stream checkpoints there so that any
    executor can read them after another is lost.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
        # A single-machine session has one file system, so its own scratch folder is shared.
        d = tempfile.mkdtemp(prefix="sysvault-")
        spark.conf.set("spark.checkpoint.dir", d)
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder."""
    return f"{shared_dir(spark)}/sysvault-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write df once to a new table under the shared folder and read it back.

    Cuts the lineage, so later steps (and a retry after a lost executor) start
    from the written table instead of recomputing the plan.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def by_shuffle(df):
    """df, to be joined by a shuffle of both sides however small Spark takes it to be.

    For tables that grow with the input. Spark judges by the size of the compressed files and does not
    count the rows an explode adds, so it might gather such a table on the driver to broadcast it.
    """
    return df.hint("merge")


SMALL = 16 << 20  # bytes per core, below which a scan may leave cores idle


def spread(df):
    """Round-robin df over the cluster's cores when it is read from few, small files.

    Large inputs pass through unchanged, since Spark splits their files; a small table
    stored as one row group would otherwise be parsed by a single task. The
    files come from the scan's own listing, so no job runs here.
    """
    spark = df.sparkSession
    n, files = spark.sparkContext.defaultParallelism, df.inputFiles()
    few = 0 < len(files) < n
    return df.repartition(n) if few and sum(storage.size(spark, f) for f in files) < n * SMALL else df
