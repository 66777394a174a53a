"""Whole sitemap builds: entries in document order, rendered, sharded and published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlmap.plans import publish as pub
from crawlmap.plans.entries import SitemapBuild
from crawlmap.plans.render import SHARD_SIZE, ordered_entries, sitemap_documents
from crawlmap.sources.settings import output_paths


def site_rows(build: SitemapBuild) -> DataFrame:
    return build.frame.select("site_id", "base", "mobile_sitemap", "debug", "active", "lists_entries")


def documents(build: SitemapBuild, sites: DataFrame, stylesheet: str | None = None,
              shard_size: int = SHARD_SIZE) -> DataFrame:
    ordered = ordered_entries(build.internal_entries())
    return sitemap_documents(ordered, sites, shard_size=shard_size, stylesheet=stylesheet)


def publish_sitemaps(build: SitemapBuild, root: str, stylesheet: str | None = None) -> DataFrame:
    """Write sitemap.xml and its gzip copy for every site with a safe, unshared folder.

    Returns (site_id, path, gz_path, urls); paths start with ``root``.  ``stylesheet`` is the URL
    that standard files name for display in browsers.
    """
    folders = output_paths(build.t.sites).where("ok")
    sites = site_rows(build).join(folders.select("site_id"), "site_id", "left_semi")
    manifest = pub.publish(documents(build, sites, stylesheet), folders, root)
    base = F.lit(root.rstrip("/") + "/")
    return manifest.select("site_id", F.concat(base, "path").alias("path"), F.concat(base, "gz_path").alias("gz_path"), "urls")


def fallback_folders(sites: DataFrame) -> DataFrame:
    """Each active site's folder; unsafe or shared folders fall back to ``sitemaps/site-<id>``.

    ``sites`` must hold all sites, also when only some are built: whether a folder is shared
    depends on the others.
    """
    return output_paths(sites).select(
        "site_id", F.when(F.col("ok"), F.col("folder"))
        .otherwise(F.concat(F.lit("sitemaps/site-"), F.col("site_id").cast("string"))).alias("folder"))


def build_sitemaps(build: SitemapBuild, root: str, shard_size: int = SHARD_SIZE, all_sites: DataFrame | None = None,
                   times: DataFrame | None = None, stylesheet: str | None = None) -> DataFrame:
    """Publish every active site's sitemap and return (site_id, path, gz_path, entries, is_mobile).

    Paths are relative to ``root``.  When ``build`` covers some sites only, ``all_sites`` is the
    whole table of sites; files and manifest rows of the others then stay as they are.
    """
    folders = fallback_folders(build.t.sites if all_sites is None else all_sites)
    sites = site_rows(build).where("active")
    manifest = pub.publish(documents(build, sites, stylesheet, shard_size), folders, root, complete=all_sites is None, times=times)
    return (manifest.join(sites.select("site_id", F.col("mobile_sitemap").alias("is_mobile")), "site_id")
            .select("site_id", "path", "gz_path", F.col("urls").alias("entries"), "is_mobile"))
