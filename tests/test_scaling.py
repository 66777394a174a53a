"""Work that grows with the content is done once, and large tables stay where they are."""

from pyspark.sql import functions as F

from crawlmap.plans.entries import SitemapBuild
from crawlmap.plans.monitoring import entry_count_estimate
from crawlmap.plans.render import ordered_entries, sitemap_documents
from crawlmap.sources.report import read_sitemaps
from crawlmap.sources.tables import ContentTables, SiteSubset
from golden import AS_OF, EXPECTED, HOME, golden_rows, write_tables


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_documents_join_entries_without_a_shuffle(spark):
    """A site's entries need not meet in one task to be dealt out to its files."""
    entries = spark.range(1, 26).selectExpr("1L AS site_id", "id AS seq", "'posts' AS section", "concat('http://x/', id) AS loc",
                                            "DATE'2024-01-01' AS lastmod", "'daily' AS changefreq", "CAST(0.6 AS decimal(2,1)) AS priority")
    sites = F.broadcast(spark.createDataFrame([(1, "http://x", False, False)], "site_id bigint, base string, mobile_sitemap boolean, debug boolean"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        documents = sitemap_documents(entries, sites, shard_size=10)
        assert "SortMergeJoin" not in documents._jdf.queryExecution().executedPlan().toString()
        urls = {r.file_name: r.n for r in documents.groupBy("file_name").agg(F.sum("urls").alias("n")).collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert urls == {"sitemap.xml": 0, "sitemap-1.xml": 10, "sitemap-2.xml": 10, "sitemap-3.xml": 5}


def test_estimate_sketches_entries_once(spark):
    entries = spark.range(3000).selectExpr("IF(id < 40, 1L, 2L) AS site_id", "concat('http://x/', id % 2900) AS loc")
    df = entry_count_estimate(entries)
    assert "approx_count_distinct" not in _plan(df)
    found = {r.site_id: r.estimate for r in df.collect()}
    assert found[1] == 40 and abs(found[2] - 2900) < 145


def test_builds_at_two_dates_share_what_has_no_date(spark, tmp_path):
    old = SitemapBuild(ContentTables(spark, write_tables(spark, str(tmp_path))), "2024-06-01")
    old.internal_entries()
    new = old.at(AS_OF)
    assert new.posts is old.posts and new.page_tree is old.page_tree and new.term_totals is old.term_totals
    found = ordered_entries(new.internal_entries()).orderBy("seq").collect()
    assert [(r["loc"][len(HOME):], str(r["lastmod"]), r["changefreq"], str(r["priority"])) for r in found] == EXPECTED


def test_chosen_sites_are_read_without_a_shuffle(spark, tmp_path):
    sites = spark.createDataFrame([(1,), (1,), (7,)], "site_id bigint")
    chosen = SiteSubset(spark, write_tables(spark, str(tmp_path)), sites)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "Exchange hashpartitioning" not in chosen.raw("posts")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert chosen.raw("posts").count() == len(golden_rows()["posts"])


def test_sitemaps_are_parsed_once(spark, tmp_path):
    """Made-up files: one with URLs, one without."""
    for name, urls in (("a", "<url><loc>http://x/1</loc></url><url><loc>http://x/2</loc></url>"), ("b", "")):
        (tmp_path / name).mkdir()
        (tmp_path / name / "sitemap.xml").write_text(f"<urlset>{urls}</urlset>")
    rows = read_sitemaps(spark, str(tmp_path), "sitemap.xml")
    assert _plan(rows).count("from_xml(") == 1
    assert [r["loc"] for r in rows.orderBy("place").collect()] == ["http://x/1", "http://x/2"]
