"""Spark session helpers: session creation, checkpoint and scratch locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a crawlmap job relies on; each is only applied when the session
# does not already define it, so cluster configuration always wins.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "crawlmap", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with crawlmap's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, wiring it into the SparkContext.

    The folder comes from ``spark.checkpoint.dir``.  Only when that setting is
    absent and the session runs in local mode does crawlmap create one of its
    own; on a cluster an unset value is an error, because lineage must be cut
    into storage that every executor can read.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running crawlmap jobs")
        configured = tempfile.mkdtemp(prefix="crawlmap-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared checkpoint location."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def output_root(spark: SparkSession) -> str:
    """Root folder for published sitemap files.

    ``spark.crawlmap.output.root`` names it; without that setting each call gets a
    fresh folder under the shared checkpoint location.
    """
    configured = spark.conf.get("spark.crawlmap.output.root", None)
    if configured:
        return configured
    path = scratch_path(spark, "sitemaps-out")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def cut_lineage(df):
    """Materialise ``df`` into the reliable checkpoint folder and return it.

    The checkpoint lives in the shared ``spark.checkpoint.dir`` (never a
    local-only checkpoint), so the result survives the loss of executors.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df):
    """Write ``df`` once as a columnar table into the shared checkpoint folder and return it.

    For large results that are read more than once: each later read takes only the columns it needs.
    """
    path = scratch_path(df.sparkSession, "stored")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df, max_rows: int = 2_000_000):
    """Broadcast ``df`` when its counted size is within ``max_rows``; else leave it to a shuffle join.

    The input is checkpointed first so the count and the later join read the
    same rows.
    """
    from pyspark.sql import functions as F

    fixed = cut_lineage(df)
    return F.broadcast(fixed) if fixed.count() <= max_rows else fixed


def ship_library() -> None:
    """Send crawlmap's own functions to executors by value.

    Executor-side Python (Arrow batch functions) then runs even where the
    package is not installed on the workers.
    """
    import sys

    from pyspark import cloudpickle

    package = sys.modules["crawlmap"]
    try:
        cloudpickle.register_pickle_by_value(package)
    except ValueError:
        pass


def clustered(df, *keys: str):
    """Write ``df`` once as a columnar table bucketed and sorted by ``keys``, and return the table.

    Later reads take only the columns and rows they need, and joins and groupings on the keys
    start without a shuffle.  The files lie in the shared checkpoint folder, so a lost executor
    costs only its running tasks; the table is known to this session alone.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"crawlmap_{uuid.uuid4().hex}"
    # Dealing the rows out by the same hash first gives one file per bucket.
    (df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
     .option("path", scratch_path(spark, name)).option("compression", "zstd").saveAsTable(name))
    return spark.table(name)
