"""Hand-worked rows for switches, page sizes, robots lines, pings, rewrites, added links and orphaned files.

All sites, links and publications are made up for the tests.
"""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from crawlmap import jobs
from crawlmap.plans import publish as pub
from crawlmap.sources.settings import enabled_sections, site_settings
from crawlmap.sources.tables import SCHEMAS
from golden import AS_OF, HOME, golden_rows, write_tables

UTC = dt.timezone.utc


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def golden(spark):
    """The golden site with a public custom type 'recipe' and one post of it."""
    rows = golden_rows()
    rows["post_types"] = rows["post_types"] + [(1, "recipe", True, False, 9, "food"), (1, "secret", False, False, 10, None)]
    day = dt.datetime(2024, 6, 20, 9)
    rows["posts"] = rows["posts"] + [(1, 500 + k, 1, f"soup{k}", kind, "publish", "", 0, day, day) for k, kind in enumerate(["recipe", "secret"])]
    return write_tables(spark, tempfile.mkdtemp(prefix="crawlmap-rules-"), rows)


def test_sections_follow_the_switches(spark):
    options = [None, '{"version":"3.0","inc_tags":false,"inc_custom_posts":0,"inc_archives":false}', None]
    sites = spark.createDataFrame([(k, "http://x", k != 3, option) for k, option in enumerate(options, 1)],
                                  "site_id bigint, home string, blog_public boolean, options_json string")
    for field in SCHEMAS["sites"]:
        if field.name not in sites.columns:
            sites = sites.withColumn(field.name, F.lit("/%postname%/" if field.name == "permalink_structure" else None).cast(field.dataType))
    everything = ["home", "blog", "pages", "posts", "custom_types", "categories", "tags", "authors", "archives"]
    some = {"home", "blog", "pages", "posts", "categories", "authors"}
    assert _rows(enabled_sections(sites, site_settings(sites))) == sorted(
        [(1, name, rank) for rank, name in enumerate(everything, 1)]
        + [(2, name, rank) for rank, name in enumerate(everything, 1) if name in some], key=str)


def test_custom_types_have_entries(spark, golden):
    assert [(r.id, r.post_type, r.type_order, r.loc, r.lastmod) for r in jobs.custom_post_entries(spark, golden, AS_OF).collect()] == [
        (500, "recipe", 9, f"{HOME}/food/soup0/", dt.date(2024, 6, 20))]
    assert [r.id for r in jobs.custom_type_content(spark, golden).collect()] == [500]
    assert jobs.custom_type_content(spark, golden, ("recipe",)).count() == 0


def test_page_sizes_reach_the_sitemap(spark, golden):
    plain = jobs.listing_page_sizes(spark, golden, as_of=AS_OF).collect()
    assert len({r.page_size for r in plain}) == 1
    sizes = spark.createDataFrame([(1, "blog", None, 1), (1, "blog", "blog", 2), (1, "authors", None, 1)],
                                  "site_id bigint, section string, listing_key string, page_size int")
    found = {(r.section, r.listing_key): r.page_size for r in jobs.listing_page_sizes(spark, golden, sizes, AS_OF).collect()}
    assert found["blog", "blog"] == 2 and {size for (section, _), size in found.items() if section == "authors"} == {1}
    entries = jobs.sitemap_entries(spark, golden, AS_OF, page_sizes=sizes).where("section = 'blog'").collect()
    assert sorted(r.page_no for r in entries) == [1, 2, 3]


def test_rewrites_touch_content_urls_only(spark, golden):
    before = {(r.section, r.item_key, r.page_no): r.loc for r in jobs.sitemap_entries(spark, golden, AS_OF).collect()}
    found = {(r.section, r.item_key, r.page_no): r.loc for r in jobs.rewrite_urls(
        spark, golden, AS_OF, rewrite=lambda loc: F.concat(loc, F.lit("?new"))).collect()}
    for key, loc in before.items():
        content = key[0] in ("pages", "posts", "custom_types") or key == ("blog", "blog", 1)
        assert found[key] == (f"{loc}?new" if content else loc)


def test_a_table_function_adds_links(spark, golden):
    @F.udtf(returnType="site_id bigint, loc string, lastmod date, changefreq string, priority double")
    class Campaigns:
        def eval(self, site):
            for n in (1, 2):
                yield site["site_id"], f"{site['base']}/campaign/{n}", None, "7", 0.55

    rows = jobs.sitemap_entries(spark, golden, AS_OF, extension=Campaigns).where("section = 'extras'").collect()
    assert sorted((r.loc, r.changefreq, str(r.priority)) for r in rows) == [(f"{HOME}/campaign/{n}", "weekly", "0.6") for n in (1, 2)]


def _log(spark, rows):
    return spark.createDataFrame([(n, site, dt.datetime(2024, 1, day, tzinfo=UTC), path, gz, ok)
                                  for n, (site, day, path, gz, ok) in enumerate(rows)], SCHEMAS["published_files"])


def test_robots_lines_and_pings(spark):
    frame = spark.createDataFrame(
        [(1, "http://a.example/", True, True, True), (2, "http://b.example/x", True, True, True), (3, "http://c.example", False, True, True),
         (4, "http://localhost/d", True, True, True), (5, "http://e.example", True, False, True), (6, "http://f.example", True, True, True),
         (7, "http://g.example", True, True, False)],
        "site_id bigint, home string, blog_public boolean, active boolean, ping_enabled boolean")
    current = pub.manifest_upsert(_log(spark, [(site, 1, "sitemaps/sitemap.xml", site != 2, True) for site in (1, 2, 3, 4, 5, 7)]))
    assert _rows(pub.robots_directives(frame, current)) == [
        (1, "Sitemap: http://a.example/sitemap.xml.gz"), (2, "Sitemap: http://b.example/x/sitemap.xml"),
        (4, "Sitemap: http://localhost/d/sitemap.xml.gz"), (7, "Sitemap: http://g.example/sitemap.xml.gz")]
    due = spark.createDataFrame([(site, dt.datetime(2024, 1, 2)) for site in range(1, 8)], "site_id bigint, due_at timestamp")
    pings = pub.notification_outbox(due, frame, current, (("s", "http://s/?u="),)).select("site_id", "service", "url")
    assert _rows(pings) == [(1, "s", "http://s/?u=http%3A%2F%2Fa.example%2Fsitemap.xml.gz"),
                            (2, "s", "http://s/?u=http%3A%2F%2Fb.example%2Fx%2Fsitemap.xml")]


def test_orphaned_files(spark):
    log = _log(spark, [(1, 1, "sitemaps/a/sitemap.xml", True, True), (1, 2, "sitemaps/old/sitemap.xml", False, True),
                       (2, 3, "sitemaps/old/sitemap.xml", True, True), (2, 4, "sitemaps/gone/sitemap.xml", None, True),
                       (9, 5, "sitemaps/a/sitemap.xml", True, True), (1, 6, "sitemaps/failed/sitemap.xml", True, False)])
    sites = spark.createDataFrame([(1,)], "site_id bigint")
    folders = spark.createDataFrame([(1, "sitemaps/a")], "site_id bigint, folder string")
    found = {r.path: (r.reason, r.last_published.day, r.has_gzip, r.site_ids) for r in pub.orphan_sitemaps(log, sites, folders).collect()}
    assert found == {"sitemaps/old/sitemap.xml": ("moved", 3, True, [1, 2]), "sitemaps/gone/sitemap.xml": ("inactive", 4, False, [2])}
