"""Publishing sitemap files, the publication manifest, robots lines and ping rows.

Files are published in two phases.  First every file and its level-9 gzip copy are written under
a staging folder of this run: document lines are hash-partitioned by (site, file) and sorted by
line number, so each task streams whole files of at most one shard (50,000 URLs).  The list of
finished files is checkpointed, which counts each file once however often its task ran.  Only
when all are complete does a second job move them into place, also on the executors: a build
that fails before leaves every old file as it was.

Within a site, shards are placed before the ``sitemap.xml`` that lists them.  A site that shrinks
keeps no outdated shard: the ones it no longer lists are replaced by empty sitemaps.  Files
depend on their content alone (the gzip header carries no time), so a repeated build gives the
same bytes.  The manifest is written last; it is a log, so the rows of other sites never change.
"""

from __future__ import annotations

import os
import posixpath
import re
import time
import uuid
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlmap.functions.text import base_url, form_encode, home_host
from crawlmap.plans.render import SITEMAP_NS
from crawlmap.session import cut_lineage, ship_library

# Search-engine ping endpoints (service name, URL prefix) used when a caller
# gives none; notifications are only built as rows, never sent.
DEFAULT_PING_SERVICES = (
    ("google", "http://www.google.com/ping?sitemap="),
    ("bing", "http://www.bing.com/ping?siteMap="),
)

STAGED = "site_id bigint, folder string, file_name string, staged string, urls bigint"
PLACED = "site_id bigint, folder string, urls bigint, files bigint"
MANIFEST = ("publication bigint, complete boolean, published_at timestamp, site_id bigint, path string, gz_path string, "
            "urls bigint, files bigint")
_SHARD = re.compile(r"sitemap-([0-9]+)\.xml")


def _filesystem(root: str):
    import pyarrow.fs as pafs
    if "://" in root:
        fs, path = pafs.FileSystem.from_uri(root)
        return fs, path
    return pafs.LocalFileSystem(), os.path.abspath(root)


class _FileWriter:
    """Streams one file and its gzip copy."""

    def __init__(self, fs, path: str):
        self.plain, self.gz = (fs.open_output_stream(name, compression=None) for name in (path, path + ".gz"))
        self.zip = zlib.compressobj(9, zlib.DEFLATED, 31)
        self.empty = True

    def add(self, lines: pa.Array) -> None:
        """Append lines of text, joined in Arrow without a Python object for each."""
        data = pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), "\n")[0].as_buffer()
        for part in ([] if self.empty else [b"\n"]) + [data]:
            self.plain.write(part)
            self.gz.write(self.zip.compress(part))
        self.empty = False

    def close(self) -> None:
        self.gz.write(self.zip.flush())
        self.plain.close()
        self.gz.close()


def _stage_partition(batches, staging: str):
    """Write the partition's files under names of their own; one row per file."""
    fs, base = _filesystem(staging)
    folder = posixpath.join(base, str(TaskContext.get().taskAttemptId()))
    fs.create_dir(folder, recursive=True)
    writer, key, urls, done = None, None, 0, []

    def finish():
        writer.close()
        done.append((*key, posixpath.join(folder, f"{key[0]}-{key[2]}"), urls))

    for batch in batches:
        names = [batch.column(name) for name in ("site_id", "folder", "file_name")]
        codes = np.array([column.dictionary_encode().indices.to_numpy() for column in names])
        starts = [0, *(np.flatnonzero((codes[:, 1:] != codes[:, :-1]).any(axis=0)) + 1)] if len(batch) else []
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            new = tuple(column[int(start)].as_py() for column in names)
            if new != key:
                if writer:
                    finish()
                key, urls = new, 0
                writer = _FileWriter(fs, posixpath.join(folder, f"{key[0]}-{key[2]}"))
            part = batch.slice(int(start), int(end - start))
            writer.add(part.column("text"))
            urls += pc.sum(part.column("urls")).as_py()
    if writer:
        finish()
    columns = list(zip(*done)) or [()] * 5
    yield pa.RecordBatch.from_arrays(
        [pa.array(values, kind) for values, kind in zip(columns, (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()))],
        names=["site_id", "folder", "file_name", "staged", "urls"])


def stage_documents(documents: DataFrame, folders: DataFrame, staging: str) -> DataFrame:
    """Write every document file under ``staging``; one row per finished file."""
    ship_library()
    lines = documents.join(folders.select("site_id", "folder"), "site_id")
    return cut_lineage(lines.repartition("site_id", "file_name").sortWithinPartitions("site_id", "file_name", "line_no")
                       .select("site_id", "folder", "file_name", "text", "urls")
                       .mapInArrow(lambda batches: _stage_partition(batches, staging), STAGED))


def _move(fs, source: str, target: str) -> None:
    """Move a file and its gzip copy; one that is gone was moved by an earlier attempt."""
    import pyarrow.fs as pafs
    for end in (".gz", ""):
        if fs.get_file_info(source + end).type == pafs.FileType.File:
            fs.move(source + end, target + end)
        elif fs.get_file_info(target + end).type != pafs.FileType.File:
            raise FileNotFoundError(source + end)


def _place_partition(batches, root: str, staging: str):
    """Move the partition's files into their sites' folders, the ``sitemap.xml`` of a site last."""
    import pyarrow.fs as pafs
    fs, base = _filesystem(root)
    spare = posixpath.join(_filesystem(staging)[1], f"empty-{TaskContext.get().taskAttemptId()}.xml")
    done, shards, urls = [], 0, 0
    for pdf in batches:
        for row in pdf.itertuples():
            folder = posixpath.join(base, row.folder)
            fs.create_dir(folder, recursive=True)
            _move(fs, row.staged, posixpath.join(folder, row.file_name))
            urls += row.urls
            if row.file_name != "sitemap.xml":
                shards += 1
                continue
            outdated = posixpath.join(folder, f"sitemap-{shards + 1}.xml")
            while fs.get_file_info(outdated).type == pafs.FileType.File:
                writer = _FileWriter(fs, spare)
                writer.add(pa.array(['<?xml version="1.0" encoding="UTF-8"?>', f'<urlset xmlns="{SITEMAP_NS}">', "</urlset>"]))
                writer.close()
                _move(fs, spare, outdated)
                outdated = posixpath.join(folder, f"sitemap-{int(_SHARD.search(outdated)[1]) + 1}.xml")
            done.append((row.site_id, row.folder, urls, shards + 1))
            shards, urls = 0, 0
    yield pd.DataFrame(done, columns=["site_id", "folder", "urls", "files"])


def place_documents(staged: DataFrame, root: str, staging: str) -> DataFrame:
    """Move finished files into place; one row per site."""
    return cut_lineage(staged.repartition("site_id").sortWithinPartitions("site_id", F.col("file_name") == "sitemap.xml")
                       .mapInPandas(lambda batches: _place_partition(batches, root, staging), PLACED))


def publish(documents: DataFrame, folders: DataFrame, root: str, complete: bool = True, times: DataFrame | None = None) -> DataFrame:
    """Write the files, then one manifest row per site, and return those rows.

    ``complete`` says that ``documents`` covers all sites; sites missing from it then leave the
    manifest.  ``times(site_id, published_at)`` gives publication times other than now.  Paths in
    the manifest are relative to ``root``.
    """
    staging = f"{root.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    try:
        placed = place_documents(stage_documents(documents, folders, staging), root, staging)
    finally:
        fs, folder = _filesystem(staging)
        fs.create_dir(folder)
        fs.delete_dir(folder)
    publication = time.time_ns()
    path = F.concat("folder", F.lit("/sitemap.xml"))
    if times is None:
        times = placed.select("site_id", F.lit(None).cast("timestamp").alias("published_at"))
    placed = placed.join(times.select("site_id", "published_at"), "site_id", "left").withColumn(
        "published_at", F.coalesce("published_at", F.current_timestamp()))
    target = f"{root.rstrip('/')}/_manifest"
    (placed.select(F.lit(publication).alias("publication"), F.lit(complete).alias("complete"), "published_at", "site_id",
                   path.alias("path"), F.concat(path, F.lit(".gz")).alias("gz_path"), "urls", "files")
     .write.mode("append").parquet(target))
    return documents.sparkSession.read.schema(MANIFEST).parquet(target).where(F.col("publication") == publication)


def current_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every site's latest manifest row since the last complete publication."""
    log = spark.read.schema(MANIFEST).parquet(f"{root.rstrip('/')}/_manifest")
    start = log.where("complete").agg(F.max("publication")).first()[0] or 0
    columns = [c for c in log.columns if c != "site_id"]
    latest = F.max_by(F.struct(*columns), "publication").alias("last")
    return log.where(F.col("publication") >= start).groupBy("site_id").agg(latest).select("site_id", "last.*").select(*log.columns)


def manifest_upsert(log: DataFrame, new: DataFrame | None = None) -> DataFrame:
    """Each site's current file: its latest successful publication (ties: larger id).

    ``log`` is the publication log and ``new`` optional rows to merge into
    it.  Rows are merged by ``publish_id``, so merging the same rows again
    changes nothing and a later success replaces only its own site's row.
    """
    rows = log if new is None else log.unionByName(new.select(*log.columns))
    rows = rows.dropDuplicates(["publish_id"]).where(F.col("succeeded"))
    latest = F.max_by(F.struct("publish_id", "published_at", "path", "has_gzip"),
                      F.struct("published_at", "publish_id"))
    return (rows.groupBy("site_id").agg(latest.alias("c"), F.count("*").alias("publications"))
            .select("site_id", "c.publish_id", "c.published_at", "c.path", "c.has_gzip", "publications"))


def orphan_sitemaps(log: DataFrame, sites: DataFrame, folders: DataFrame) -> DataFrame:
    """Published paths that no active site owns any more, for an operator to review; no file is touched.

    ``sites`` are the active sites and ``folders`` their current output folders.  ``moved`` means
    that a site which published at the path is still active, ``inactive`` that none is.
    """
    current = folders.select(F.concat("folder", F.lit("/sitemap.xml")).alias("path"))
    active = sites.select("site_id", F.lit(True).alias("active"))
    return (log.where("succeeded").join(current, "path", "left_anti").join(active, "site_id", "left").groupBy("path")
            .agg(F.when(F.bool_or(F.coalesce("active", F.lit(False))), F.lit("moved")).otherwise(F.lit("inactive")).alias("reason"),
                 F.max("published_at").alias("last_published"), F.bool_or(F.coalesce("has_gzip", F.lit(False))).alias("has_gzip"),
                 F.sort_array(F.collect_set("site_id")).alias("site_ids")))


def sitemap_url(home, has_gzip):
    return F.concat(base_url(home), F.lit("/"),
                    F.when(has_gzip, F.lit("sitemap.xml.gz")).otherwise(F.lit("sitemap.xml")))


def robots_directives(frame: DataFrame, current: DataFrame) -> DataFrame:
    """'Sitemap: <url>' for each public, active site with a current publication (gzip preferred)."""
    return (frame.where(F.col("active") & F.coalesce(F.col("blog_public"), F.lit(False)))
            .join(current.select("site_id", "has_gzip"), "site_id")
            .select("site_id", F.concat(F.lit("Sitemap: "), sitemap_url(F.col("home"), F.col("has_gzip")))
                    .alias("line")))


def notification_outbox(schedule: DataFrame, frame: DataFrame, current: DataFrame,
                        services=DEFAULT_PING_SERVICES) -> DataFrame:
    """One ping request row per finished rebuild and search service; nothing is sent.

    Local ('localhost'), private, inactive and ping-disabled sites are
    skipped, as are sites without a current publication.  The service list
    is a short literal array exploded per rebuild, not a join.
    """
    sites = (frame.where(F.col("active") & F.coalesce(F.col("blog_public"), F.lit(False))
                         & F.col("ping_enabled") & (home_host(F.col("home")) != "localhost"))
             .join(current.select("site_id", "has_gzip"), "site_id")
             .select("site_id", form_encode(sitemap_url(F.col("home"), F.col("has_gzip"))).alias("_target")))
    svc = F.array(*[F.struct(F.lit(name).alias("service"), F.lit(prefix).alias("prefix"))
                    for name, prefix in services])
    return (schedule.select("site_id", "due_at").join(sites, "site_id")
            .select("site_id", "due_at", "_target", F.explode(svc).alias("s"))
            .select("site_id", "due_at", F.col("s.service").alias("service"),
                    F.concat(F.col("s.prefix"), F.col("_target")).alias("url")))
