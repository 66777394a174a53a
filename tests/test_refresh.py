"""Refreshing rebuilds only due sites, leaves other sites alone, and is idempotent."""

import datetime as dt
import os
import tempfile

from crawlmap import jobs
from crawlmap.plans.publish import current_manifest
from crawlmap.sources.tables import SCHEMAS
from crawlmap.streaming.refresh import refresh_sitemaps, refresh_stream
from golden import AS_OF, golden_rows, write_tables

NOW = "2024-06-30T12:00:00Z"


def _two_sites():
    rows = golden_rows()
    site = list(rows["sites"][0])
    site[0], site[1] = 2, "https://y.example/blog"
    rows["sites"].append(tuple(site))
    for name in ("posts", "postmeta", "terms", "term_taxonomy", "term_relationships", "site_users", "post_types"):
        rows[name] = rows[name] + [(2,) + tuple(r[1:]) for r in rows[name] if r[0] == 1]
    utc = dt.timezone.utc
    # Made-up activity: site 1 saved a post this morning; site 2 was published after its last change.
    rows["save_events"] = [(1, 1, dt.datetime(2024, 6, 30, 8, 0, tzinfo=utc), 11, False, True, "publish", "")]
    rows["site_changes"] = [(1, 2, dt.datetime(2024, 6, 29, 8, 0, tzinfo=utc), "settings_saved")]
    rows["published_files"] = [(1, 2, dt.datetime(2024, 6, 29, 9, 0, tzinfo=utc), "sitemaps/blog/sitemap.xml",
                                True, True)]
    return rows


def _contents(root):
    found = {}
    for folder, _, names in os.walk(os.path.join(root, "sitemaps")):
        for name in names:
            with open(os.path.join(folder, name), "rb") as file:
                found[os.path.relpath(os.path.join(folder, name), root)] = file.read()
    return found


def _manifest(spark, root):
    return {r.site_id: r for r in current_manifest(spark, root).collect()}


def test_only_due_sites_are_rebuilt(spark):
    tables = write_tables(spark, tempfile.mkdtemp(prefix="crawlmap-refresh-in-"), _two_sites())
    root = tempfile.mkdtemp(prefix="crawlmap-refresh-out-")
    first = sorted(tuple(r) for r in refresh_sitemaps(spark, tables, AS_OF, NOW, root).collect())
    assert [r[0] for r in first] == [1]
    before = _contents(root)
    assert sorted(before) == ["sitemaps/sitemap.xml", "sitemaps/sitemap.xml.gz"]
    second = sorted(tuple(r) for r in refresh_sitemaps(spark, tables, AS_OF, NOW, root).collect())
    assert second == first and _contents(root) == before
    current = {r["site_id"]: r for r in spark.read.parquet(f"{root}/_current").collect()}
    assert set(current) == {1, 2} and current[2]["publish_id"] == 1 and current[1]["path"] == "sitemaps/sitemap.xml"


def test_refreshing_one_of_two_sites_that_share_a_folder(spark):
    """Paths, the other site's file and all manifest rows stay as the full build gave them."""
    rows = _two_sites()
    rows["sites"][1] = (2, rows["sites"][0][1], *rows["sites"][1][2:])
    tables = write_tables(spark, tempfile.mkdtemp(prefix="crawlmap-refresh-in-"), rows)
    root = tempfile.mkdtemp(prefix="crawlmap-refresh-out-")
    jobs.build_sitemaps(spark, tables, AS_OF, root)
    files, manifest = _contents(root), _manifest(spark, root)
    assert sorted(files) == [f"sitemaps/site-{n}/sitemap.xml{end}" for n in (1, 2) for end in ("", ".gz")]
    assert [r.site_id for r in refresh_sitemaps(spark, tables, AS_OF, NOW, root).collect()] == [1]
    assert _contents(root) == files
    after = _manifest(spark, root)
    assert after[2] == manifest[2]
    assert (after[1].path, after[1].urls, after[1].files) == (manifest[1].path, manifest[1].urls, manifest[1].files)


def test_stream_publishes_open_and_closed_windows(spark):
    """Made-up saves: two windows of site 1 and one of site 2; a second run adds one more save."""
    utc = dt.timezone.utc
    rows = _two_sites()
    tables = write_tables(spark, tempfile.mkdtemp(prefix="crawlmap-refresh-in-"), rows)
    root, work, source = (tempfile.mkdtemp(prefix=f"crawlmap-refresh-{name}-") for name in ("out", "work", "saves"))

    def save(event_id, site, hour, minute):
        return (event_id, site, dt.datetime(2024, 6, 30, hour, minute, tzinfo=utc), 11, False, True, "publish", "")

    def run(*saves):
        spark.createDataFrame(list(saves), SCHEMAS["save_events"]).coalesce(1).write.mode("append").parquet(source)
        found = refresh_stream(spark, tables, source, work, root, AS_OF).collect()
        return sorted((r.site_id, r.due_at.replace(tzinfo=utc).strftime("%H:%M"), r.entries) for r in found)

    entries = {r.site_id: r.entries for r in jobs.build_sitemaps(spark, tables, AS_OF, tempfile.mkdtemp(prefix="crawlmap-full-")).collect()}
    assert run(save(1, 1, 8, 0), save(2, 1, 8, 9), save(3, 1, 11, 0)) == [(1, "08:10", entries[1]), (1, "11:10", entries[1])]
    assert set(_manifest(spark, root)) == {1}
    file = _contents(root)["sitemaps/sitemap.xml"]
    assert run(save(4, 2, 11, 30), save(3, 1, 11, 0)) == [(1, "08:10", entries[1]), (1, "11:10", entries[1]), (2, "11:40", entries[2])]
    assert set(_manifest(spark, root)) == {1, 2} and _contents(root)["sitemaps/sitemap.xml"] == file
    pings = spark.read.parquet(f"{work}/pings").select("site_id", "service").distinct().collect()
    assert {r.site_id for r in pings} == {r.site_id for r in jobs.site_settings(spark, tables).where("ping_enabled").collect()}
