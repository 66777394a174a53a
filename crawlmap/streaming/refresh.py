"""Rebuilding only the sites that need it, in batch and as a stream.

A site is due when it is active and has a throttled rebuild due by ``now``
or is stale (no current sitemap, or one older than its last invalidation).
Due sites are rebuilt in full, once, from tables restricted to them by a
semi-join at the scan, so the cost follows the due sites, not all sites.
Other sites' files and manifest rows are never touched.

The stream job throttles all saves that have arrived, then rebuilds each site with a window that
has not been published, once.  A site whose window is still open counts too; its rebuild is
repeated when the window has closed in a later run.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlmap.plans import publish as pub
from crawlmap.plans.entries import SitemapBuild
from crawlmap.plans.sitemaps import build_sitemaps
from crawlmap.session import cut_lineage
from crawlmap.sources.settings import site_gate
from crawlmap.sources.tables import ContentTables, SiteSubset
from crawlmap.streaming import saves as sv
from crawlmap.streaming.throttle import closed_windows, run_throttle


def due_sites(t: ContentTables, now: str, delay_seconds: int = sv.REBUILD_DELAY_SECONDS) -> DataFrame:
    """Active sites with a rebuild due by ``now`` or a stale sitemap as of ``now``."""
    cutoff = F.lit(now).cast("timestamp")
    gate = site_gate(t.sites)
    scheduled = (sv.rebuild_schedule(t.save_events.where(F.col("ts") <= cutoff), delay_seconds)
                 .where(F.col("due_at") <= cutoff).select("site_id"))
    current = pub.manifest_upsert(t.published_files.where(F.col("published_at") <= cutoff))
    log = sv.invalidation_log(sv.relevant_saves(t.save_events), t.site_changes)
    stale = sv.stale_sites(gate, log, current, now).select("site_id")
    return (scheduled.unionByName(stale).distinct()
            .join(gate.where("active").select("site_id"), "site_id", "left_semi"))


def publication_rows(manifest: DataFrame) -> DataFrame:
    """Publication-log rows for written files (ids derived from site and time)."""
    return manifest.select(
        F.abs(F.xxhash64("site_id", "published_at")).alias("publish_id"), "site_id", "published_at", "path",
        F.lit(True).alias("has_gzip"), F.lit(True).alias("succeeded"))


def rebuild_sites(t: ContentTables, sites: DataFrame, as_of: str, root: str) -> DataFrame:
    """Rebuild and publish the sites of ``sites(site_id, published_at)`` only; returns their manifest rows."""
    sites = cut_lineage(sites.select("site_id", "published_at"))
    subset = SiteSubset(t.spark, t.root, sites)
    return build_sitemaps(SitemapBuild(subset, as_of), root, all_sites=t.sites, times=sites)


def current_publications(t: ContentTables, root: str) -> DataFrame:
    """Each site's current file, by the publication log and the files written under ``root``."""
    return pub.manifest_upsert(t.published_files, publication_rows(pub.current_manifest(t.spark, root)))


def refresh_sitemaps(spark: SparkSession, tables_dir: str, as_of: str, now: str, root: str) -> DataFrame:
    """Rebuild due or missing sites; write their publications into the merged manifest.

    Returns (site_id, entries).  Re-running with the same inputs rewrites the
    same files and manifest rows.
    """
    t = ContentTables(spark, tables_dir)
    due = due_sites(t, now).withColumn("published_at", F.lit(now).cast("timestamp"))
    manifest = rebuild_sites(t, due, as_of, root)
    current_publications(t, root).write.mode("overwrite").parquet(f"{root.rstrip('/')}/_current")
    return manifest.select("site_id", "entries")


REBUILT = "site_id bigint, due_at timestamp, entries bigint"


def refresh_stream(spark: SparkSession, tables_dir: str, source_dir: str, work_dir: str, root: str, as_of: str,
                   files_per_batch: int | None = None, services=pub.DEFAULT_PING_SERVICES) -> DataFrame:
    """Run the save stream to the end of its input, then rebuild and publish the sites it makes due.

    Returns one row per rebuild (site_id, due_at, entries) since the first run.  Ping rows go to
    ``work_dir/pings`` and published windows to ``work_dir/rebuilds``, one folder per run, written
    after the files: a run that stops before publishes them the next time.
    """
    t, work = ContentTables(spark, tables_dir), work_dir.rstrip("/")
    schedule = cut_lineage(run_throttle(spark, source_dir, work, files_per_batch=files_per_batch))
    spark.createDataFrame([], REBUILT).write.mode("ignore").parquet(f"{work}/rebuilds/run=0")
    done = cut_lineage(spark.read.schema(REBUILT).option("recursiveFileLookup", "true").parquet(f"{work}/rebuilds"))
    active = site_gate(t.sites).where("active").select("site_id")
    fresh = cut_lineage(schedule.select("site_id", "due_at").join(done, ["site_id", "due_at"], "left_anti")
                        .join(active, "site_id", "left_semi"))
    if fresh.isEmpty():
        return done
    manifest = rebuild_sites(t, fresh.groupBy("site_id").agg(F.max("due_at").alias("published_at")), as_of, root)
    rebuilt = cut_lineage(fresh.join(manifest.select("site_id", "entries"), "site_id"))
    run = time.time_ns()
    frame = SitemapBuild(t, as_of).frame
    pub.notification_outbox(fresh, frame, current_publications(t, root), services).write.parquet(f"{work}/pings/run={run}")
    rebuilt.join(closed_windows(spark, work), ["site_id", "due_at"], "left_semi").write.parquet(f"{work}/rebuilds/run={run}")
    return done.unionByName(rebuilt)
