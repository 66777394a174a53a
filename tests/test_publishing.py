"""Published files: two-phase placement, shrinking sites, URI roots, and reading files back."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crawlmap import jobs
from crawlmap.plans import publish as pub
from crawlmap.plans.entries import SitemapBuild
from crawlmap.plans.render import ordered_entries, sitemap_documents
from crawlmap.sources.report import published_entries, read_sitemaps
from conftest import data_dir

ENTRY = "site_id bigint, seq bigint, section string, loc string, lastmod date, changefreq string, priority decimal(2,1)"
FOLDERS = [(1, "sitemaps/one é+%20 x"), (2, "sitemaps/two")]


def _documents(spark, urls, shard_size=10):
    """Documents of two made-up sites with so many URLs each."""
    rows = [(site, n, "posts", f" http://x/{site}/{n} ", None, "weekly", None) for site, count in urls.items() for n in range(1, count + 1)]
    sites = spark.createDataFrame([(site, f"http://x/{site}", site == 2, False) for site in urls],
                                  "site_id bigint, base string, mobile_sitemap boolean, debug boolean")
    return sitemap_documents(spark.createDataFrame(rows, ENTRY), sites, shard_size)


def _files(root):
    found = {}
    for folder, _, names in os.walk(root):
        for name in names:
            if ".xml" in name:
                with open(os.path.join(folder, name), "rb") as file:
                    found[os.path.relpath(os.path.join(folder, name), root)] = file.read()
    return found


@pytest.fixture()
def folders(spark):
    return spark.createDataFrame(FOLDERS, "site_id bigint, folder string")


def test_a_shrunken_site_lists_and_keeps_only_current_urls(spark, folders):
    root = tempfile.mkdtemp(prefix="crawlmap-publish-")
    pub.publish(_documents(spark, {1: 35, 2: 3}), folders, f"file://{root}")
    before = _files(root)
    assert len([name for name in before if "one" in name]) == 10
    manifest = pub.publish(_documents(spark, {1: 12}), folders, f"file://{root}", complete=False)
    assert [(r.site_id, r.path, r.urls, r.files) for r in manifest.collect()] == [(1, f"{FOLDERS[0][1]}/sitemap.xml", 12, 3)]
    after = _files(root)
    assert {name: data for name, data in after.items() if "two" in name} == {name: data for name, data in before.items() if "two" in name}
    assert b"<url>" not in after[f"{FOLDERS[0][1]}/sitemap-3.xml"] and b"<url>" in before[f"{FOLDERS[0][1]}/sitemap-3.xml"]
    assert {r.site_id: r.urls for r in pub.current_manifest(spark, root).collect()} == {1: 12, 2: 3}

    # A file that no index lists is never read.
    with open(os.path.join(root, FOLDERS[0][1], "sitemap-9.xml"), "w") as stray:
        stray.write("<urlset><url><loc>http://stray</loc></url></urlset>")
    for name in ("sitemap.xml", "sitemap.xml.gz"):
        rows = read_sitemaps(spark, root, name).orderBy("source", "place").collect()
        assert [r.loc for r in rows if "/1/" in r.loc] == [f" http://x/1/{n} " for n in range(1, 13)]
        assert len(rows) == 15
    pub.publish(_documents(spark, {2: 1}), folders, root)
    assert [r.site_id for r in pub.current_manifest(spark, root).collect()] == [2]


def test_a_failed_build_leaves_old_files(spark, folders):
    root = tempfile.mkdtemp(prefix="crawlmap-publish-")
    pub.publish(_documents(spark, {1: 12, 2: 3}), folders, root)
    before = _files(root)
    broken = _documents(spark, {1: 15, 2: 4}).withColumn("text", F.when(F.col("text").contains("/2/4 "), F.raise_error(F.lit("broken row")))
                                                         .otherwise(F.col("text")))
    with pytest.raises(Exception, match="broken row"):
        pub.publish(broken, folders, root)
    assert _files(root) == before and sorted(os.listdir(root)) == ["_manifest", "sitemaps"]


def test_files_hold_the_ordered_entries(spark):
    """All sites of the odd tables, whose extra links have spaces around URLs, quotes and entities."""
    tables, root = data_dir("odd"), tempfile.mkdtemp(prefix="crawlmap-publish-")
    manifest = jobs.build_sitemaps(spark, tables, root=root)
    build = SitemapBuild(jobs.tables(spark, tables), "2026-07-01")
    mobile = {r.site_id for r in build.frame.where("mobile_sitemap").collect()}
    wanted = {}
    for r in ordered_entries(build.internal_entries()).orderBy("site_id", "seq").collect():
        values = (None, None) if r.site_id in mobile else (r.changefreq, r.priority)
        wanted.setdefault(r.site_id, []).append((r.loc, r.lastmod, *values))
    found = {}
    for r in published_entries(spark, root, manifest).orderBy("site_id", "place").collect():
        found.setdefault(r.site_id, []).append((r.loc, r.lastmod, r.changefreq or None, r.priority))
    assert found.keys() == wanted.keys()
    for site, rows in wanted.items():
        assert found[site] == [tuple(value if value != "" else None for value in row) for row in rows]
    assert any(row[0] != row[0].strip() for rows in wanted.values() for row in rows)
    assert jobs.sitemap_changes(spark, tables, as_of_new="2026-07-01", root=root).count() == 0


def test_publish_paths_start_with_the_root(spark, sf0001):
    root = "file://" + tempfile.mkdtemp(prefix="crawlmap-publish-")
    rows = jobs.publish_sitemaps(spark, sf0001, root=root, stylesheet="http://x/s.xsl").collect()
    folders = {r.site_id: r.folder for r in jobs.output_paths(spark, sf0001).where("ok").collect()}
    assert {r.site_id: (r.path, r.gz_path) for r in rows} == {
        site: (f"{root}/{folder}/sitemap.xml", f"{root}/{folder}/sitemap.xml.gz") for site, folder in folders.items()}
    with open(rows[0].path.removeprefix("file://")) as file:
        assert 'href="http://x/s.xsl"' in file.read() or "mobile" in file.name
