"""Boundary cases of settings, exclusion lists, labels, escaping, running scans and trees."""

import datetime as dt
import random
import tempfile
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from crawlmap.functions.frequency import frequency_label, label_raw_frequency
from crawlmap.functions.text import form_encode, xml_escape
from crawlmap.operators.sequence import prefix_scan
from crawlmap.operators.trees import resolve_tree
from crawlmap.sources.settings import exclusion_ids, site_settings


def test_exclusion_list_cleaning(spark):
    rows = [(1, ",,5, 8,x13,,2 1,-7,"), (2, "5;8"), (3, ""), (4, "99999999999999999999999,4")]
    df = spark.createDataFrame(rows, "site_id bigint, exclude_pages string")
    got = sorted(tuple(r) for r in exclusion_ids(df).collect())
    assert got == [(1, 5), (1, 7), (1, 8), (1, 13), (1, 21), (2, 58), (4, 4)]


def test_stored_options_resolution(spark):
    rows = [(1, None), (2, "{}"), (3, '{"inc_tags":false,"mobile_sitemap":1,"exclude_pages":"3,4"'),
            (4, '{"inc_tags":0,"empty_author":true,"inc_authors":"no","version":"2.1"}'),
            (5, "[1,2]"), (6, "not json")]
    sites = spark.createDataFrame(rows, "site_id bigint, options_json string") \
        .withColumn("debug", F.lit(None).cast("boolean")).withColumn("ping_enabled", F.lit(None).cast("boolean"))
    got = {r["site_id"]: r for r in site_settings(sites).collect()}
    for site in (1, 2, 3, 5, 6):
        assert got[site]["inc_tags"] and not got[site]["mobile_sitemap"] and got[site]["exclude_pages"] == ""
    assert not got[4]["inc_tags"] and got[4]["empty_author"] and got[4]["inc_authors"]
    assert all(r["version"] == "3.0" and r["debug"] is False for r in got.values())


def test_frequency_thresholds(spark):
    values = ["-1", "0.0000", "3.5", "3.5001", "14", "14.0001", "91", "91.0001", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(frequency_label(F.col("v").cast("decimal(20,4)"))).collect()]
    assert got == ["daily", "daily", "daily", "weekly", "weekly", "monthly", "monthly", "yearly", "yearly"]
    raw = ["0", "", None, "7", "0.5", "-1", "hourly", "Weekly", " 7", "0.0"]
    df = spark.createDataFrame([(v,) for v in raw], "v string")
    got = [r[0] for r in df.select(label_raw_frequency(F.col("v"))).collect()]
    assert got == ["yearly", "yearly", "yearly", "weekly", "daily", "daily", "hourly", "Weekly", " 7", "daily"]


def test_numbers_of_any_length_have_a_label(spark):
    raw = {"123456789012345678": "yearly", "-" + "9" * 30: "daily", "9" * 60: "yearly", "0" * 60 + "7": "weekly", "5\n": "5\n", "+3.50004": "daily",
           "3.50005": "weekly", "3.5000499999999999999999999": "daily", "3." + "9" * 60: "weekly", "-0." + "0" * 50 + "1": "daily", "1e5": "1e5",
           "7.": "7.", ".5": ".5", "٣": "٣"}
    df = spark.createDataFrame([(v,) for v in raw], "v string")
    assert {r[0]: r[1] for r in df.select("v", label_raw_frequency(F.col("v"))).collect()} == raw


def test_no_extra_link_ends_a_build(spark):
    """Made-up links with numbers that fit no column, and a row where all but the site is missing."""
    from crawlmap.plans.entries import SitemapBuild
    from crawlmap.sources.tables import ContentTables, SCHEMAS
    from golden import AS_OF, write_tables
    build = SitemapBuild(ContentTables(spark, write_tables(spark, tempfile.mkdtemp(prefix="crawlmap-extra-"))), AS_OF)
    day = dt.date(2024, 6, 1)
    links = [(1, " http://x/1 ", day, "9" * 40, 1e25, "p"), (1, "http://x/2", None, "-1", float("nan"), "p"), (1, None, None, None, None, None),
             (1, "http://x/3", None, "Hourly", 1.25, "p"), (1, "http://x/4", None, "", float("-inf"), "p"), (1, "http://x/4", None, "", 9.96, "p"),
             (2, "http://other", None, "daily", 0.5, "p")]
    rows = build.extra_entries(spark.createDataFrame(links, SCHEMAS["extra_links"])).collect()
    assert sorted(((r.loc or "", r.lastmod, r.changefreq, r.priority) for r in rows), key=str) == sorted([
        (" http://x/1 ", day, "yearly", None), ("http://x/2", None, "daily", None), ("", None, "yearly", None),
        ("http://x/3", None, "Hourly", Decimal("1.3")), ("http://x/4", None, "yearly", None), ("http://x/4", None, "yearly", None)], key=str)


def test_escaping_and_encoding(spark):
    df = spark.createDataFrame([('https://x.example/?a=1&b="é"<i>\'',)], "loc string")
    row = df.select(xml_escape(F.col("loc")).alias("x"), form_encode(F.lit("a b*c~d.e")).alias("f")).first()
    assert row["x"] == "https://x.example/?a=1&amp;b=&quot;é&quot;&lt;i&gt;'"
    assert row["f"] == "a+b%2Ac%7Ed.e"


def test_prefix_scan_with_a_hot_group(spark):
    random.seed(7)
    rows = [(0 if random.random() < 0.6 else random.randint(1, 20), i, random.randint(-5, 50))
            for i in range(5000)]
    df = spark.createDataFrame(rows, "g bigint, o bigint, v bigint")
    counted = {(r["g"], r["o"]): r["seq"] for r in prefix_scan(df, ["g"], ["o"], partitions=16).collect()}
    highs = {(r["g"], r["o"]): r["m"] for r in
             prefix_scan(df, ["g"], ["o"], value_col="v", op="max", out_col="m", inclusive=False,
                         partitions=16).collect()}
    by_group = defaultdict(list)
    for g, o, v in rows:
        by_group[g].append((o, v))
    for g, items in by_group.items():
        high = None
        for n, (o, v) in enumerate(sorted(items), start=1):
            assert counted[(g, o)] == n
            assert highs[(g, o)] == high
            high = v if high is None else max(high, v)


def test_tree_paths_with_loops_and_broken_parents(spark):
    # Made-up pages: 1 and 2 point at each other, 3 hangs below 1, 4 points at itself,
    # 5 points at a missing page, 6 is a root with child 7.
    nodes = [(1, 1, 2, "a"), (1, 2, 1, "b"), (1, 3, 1, "c"), (1, 4, 4, "d"), (1, 5, 99, "e"),
             (1, 6, 0, "f"), (1, 7, 6, "g"), (2, 1, 0, "z")]
    df = spark.createDataFrame(nodes, "site_id bigint, id bigint, parent bigint, label string")
    got = {(r["site_id"], r["id"]): (r["path"], r["depth"], r["broken"], r["cycle"], r["on_cycle"])
           for r in resolve_tree(df).collect()}
    assert got == {
        (1, 1): ("b/a", 2, False, True, True),
        (1, 2): ("a/b", 2, False, True, True),
        (1, 3): ("b/a/c", 3, False, True, False),
        (1, 4): ("d", 1, False, True, True),
        (1, 5): ("e", 1, True, False, False),
        (1, 6): ("f", 1, False, False, False),
        (1, 7): ("f/g", 2, False, False, False),
        (2, 1): ("z", 1, False, False, False),
    }


def test_interval_rounding_is_exact(spark):
    from crawlmap.functions.frequency import days_per_change
    df = spark.createDataFrame([(70004, 20001), (10, 3), (-7, 2), (5, 0)], "a int, n bigint")
    got = [r[0] for r in df.select(days_per_change(F.col("a"), F.col("n"))).collect()]
    assert got == [Decimal("3.5000"), Decimal("3.3333"), Decimal("-3.5000"), None]


def test_url_blocks(spark):
    from crawlmap.plans.render import render_blocks
    rows = [(1, 1, 'https://x.example/?a=1&b="é"', None, "weekly", Decimal("0.6")),
            (2, 1, "https://m.example/a", None, "daily", Decimal("0.8"))]
    ordered = spark.createDataFrame(
        rows, "site_id bigint, seq bigint, loc string, lastmod date, changefreq string, priority decimal(2,1)")
    settings = spark.createDataFrame([(1, False), (2, True)], "site_id bigint, mobile_sitemap boolean")
    got = {r["site_id"]: r["block"] for r in render_blocks(ordered, settings).collect()}
    assert got[1] == ("<url>\n\t<loc>https://x.example/?a=1&amp;b=&quot;é&quot;</loc>\n"
                      "\t<changefreq>weekly</changefreq>\n\t<priority>0.6</priority>\n</url>")
    assert got[2] == ("<url>\n\t<loc>https://m.example/a</loc>\n\t<lastmod></lastmod>\n"
                      "\t<mobile:mobile/>\n</url>")
