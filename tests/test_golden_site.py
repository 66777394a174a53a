"""The hand-worked site gives exactly its expected entries, in document order."""

import gzip
import os
import tempfile

import pytest

from crawlmap.plans.entries import SitemapBuild
from crawlmap.plans.render import ordered_entries
from crawlmap.plans.sitemaps import build_sitemaps
from crawlmap.sources.report import sitemap_report
from crawlmap.sources.tables import ContentTables
from golden import AS_OF, EXPECTED, HOME, write_tables


@pytest.fixture(scope="module")
def golden_dir(spark):
    return write_tables(spark, tempfile.mkdtemp(prefix="crawlmap-golden-"))


def test_entries_in_document_order(spark, golden_dir):
    build = SitemapBuild(ContentTables(spark, golden_dir), AS_OF)
    rows = ordered_entries(build.internal_entries()).orderBy("seq").collect()
    got = [(r["loc"][len(HOME):], r["lastmod"].isoformat() if r["lastmod"] else None, r["changefreq"],
            str(r["priority"])) for r in rows]
    assert got == EXPECTED
    assert [r["seq"] for r in rows] == list(range(1, len(EXPECTED) + 1))


def test_publish_then_read_back(spark, golden_dir):
    root = tempfile.mkdtemp(prefix="crawlmap-golden-out-")
    build = SitemapBuild(ContentTables(spark, golden_dir), AS_OF)
    manifest = build_sitemaps(build, root).collect()
    assert len(manifest) == 1 and manifest[0]["entries"] == len(EXPECTED)
    path = os.path.join(root, manifest[0]["path"])
    with open(path, "rb") as plain, gzip.open(os.path.join(root, manifest[0]["gz_path"]), "rb") as packed:
        data = plain.read()
        assert data == packed.read()
    assert data.startswith(b'<?xml version="1.0" encoding="UTF-8"?>') and data.endswith(b"</urlset>")
    assert sorted(os.listdir(root)) == ["_manifest", "sitemaps"]
    report = sitemap_report(spark, [path]).collect()
    got = sorted((r["loc"][len(HOME):], r["lastmod"].isoformat(), r["frequency"], str(r["priority"]))
                 for r in report)
    want = sorted((loc, mod, freq[0].upper() + freq[1:], prio) for loc, mod, freq, prio in EXPECTED)
    assert got == want


def test_rebuild_gives_identical_bytes(spark, golden_dir):
    root = tempfile.mkdtemp(prefix="crawlmap-golden-twice-")
    build = SitemapBuild(ContentTables(spark, golden_dir), AS_OF)
    first = build_sitemaps(build, root).collect()[0]
    with open(os.path.join(root, first["gz_path"]), "rb") as f:
        before = f.read()
    second = build_sitemaps(SitemapBuild(ContentTables(spark, golden_dir), AS_OF), root).collect()[0]
    with open(os.path.join(root, second["gz_path"]), "rb") as f:
        assert f.read() == before


def test_large_site_gets_shards_and_an_index(spark, golden_dir):
    root = tempfile.mkdtemp(prefix="crawlmap-golden-shards-")
    build = SitemapBuild(ContentTables(spark, golden_dir), AS_OF)
    manifest = build_sitemaps(build, root, shard_size=5).collect()[0]
    assert manifest["entries"] == len(EXPECTED)
    path = os.path.join(root, manifest["path"])
    folder = os.path.dirname(path)
    shards = sorted(n for n in os.listdir(folder) if n.startswith("sitemap-") and n.endswith(".xml"))
    assert shards == [f"sitemap-{n}.xml" for n in range(1, 6)]
    with open(path) as index:
        text = index.read()
    assert text.count("<sitemap>") == 5 and f"{HOME}/sitemap-5.xml" in text
    for name in ("sitemap.xml", "sitemap.xml.gz"):
        rows = sitemap_report(spark, root, name).collect()
        assert sorted(r["loc"][len(HOME):] for r in rows) == sorted(e[0] for e in EXPECTED)
