"""A small hand-worked site written as Parquet tables, and its expected sitemap.

The site and its numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from crawlmap.sources.tables import SCHEMAS

AS_OF = "2024-06-30"
HOME = "https://x.example"


def ts(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day + "T09:00:00")


def _post(pid, ptype, slug, parent, pub, mod, status="publish", password="", author=1):
    return (1, pid, author, slug, ptype, status, password, parent, ts(pub), ts(mod))


def golden_rows():
    posts = [
        _post(1, "page", "front", 0, "2024-01-02", "2024-06-01"),
        _post(2, "page", "blog", 0, "2024-01-02", "2024-01-02"),
        _post(3, "page", "about", 0, "2024-01-02", "2024-01-05"),
        _post(4, "page", "team", 3, "2024-06-02", "2024-06-20"),
        _post(10, "post", "a", 0, "2023-06-01", "2023-06-30"),
        _post(11, "post", "b", 0, "2024-06-20", "2024-06-25"),
        _post(12, "post", "c", 0, "2024-06-25", "2024-06-25"),
        _post(13, "post", "d", 0, "2024-06-25", "2024-06-25"),
        _post(14, "post", "e", 0, "2024-06-25", "2024-06-29", password="x"),
        _post(15, "post", "f", 0, "2024-06-25", "2024-06-29", status="draft"),
    ]
    revisions = [(4, "2024-06-04"), (4, "2024-06-05"), (4, "2024-06-05"), (4, "2024-06-20"),
                 (10, "2023-06-30"), (11, "2024-06-25")]
    for n, (parent, day) in enumerate(revisions, start=100):
        posts.append(_post(n, "revision", f"{parent}-revision-v1", parent, day, day, status="inherit"))
    return {
        "sites": [(1, HOME, True, "page", 1, 2, 2, "/%postname%/", True, False, 0,
                   '{"exclude_pages":"13"}', False, False, ts("2020-01-01"))],
        "posts": posts,
        "postmeta": [(1, 1, 12, "_redirect_url", "https://elsewhere.example/")],
        "terms": [(1, 50, "News", "news"), (1, 60, "Hot", "hot")],
        "term_taxonomy": [(1, 500, 50, "category", 0), (1, 600, 60, "post_tag", 0)],
        "term_relationships": [(1, 10, 500, 0), (1, 11, 500, 0), (1, 11, 600, 0)],
        "site_users": [(1, 1, "ann", "Ann", ts("2020-01-01"), True)],
        "post_types": [(1, "post", True, True, 1, None), (1, "page", True, True, 2, None),
                       (1, "revision", False, True, 3, None)],
        "save_events": [], "site_changes": [], "published_files": [], "extra_links": [],
    }


EXPECTED = [
    ("/", "2024-06-01", "daily", "0.8"),
    ("/blog/", "2024-06-25", "yearly", "0.8"),
    ("/blog/page/2/", "2024-06-25", "yearly", "0.4"),
    ("/blog/page/3/", "2024-06-25", "yearly", "0.4"),
    ("/about/", "2024-01-05", "yearly", "0.4"),
    ("/about/team/", "2024-06-20", "weekly", "0.8"),
    ("/a/", "2023-06-30", "yearly", "0.6"),
    ("/b/", "2024-06-25", "weekly", "0.6"),
    ("/category/news/", "2024-06-20", "yearly", "0.2"),
    ("/tag/hot/", "2024-06-25", "weekly", "0.2"),
    ("/author/ann/", "2024-06-25", "yearly", "0.2"),
    ("/author/ann/page/2/", "2024-06-25", "yearly", "0.2"),
    ("/2023/", "2023-06-30", "yearly", "0.1"),
    ("/2024/", "2024-06-25", "daily", "0.1"),
    ("/2024/page/2/", "2024-06-25", "daily", "0.1"),
    ("/2023/06/", "2023-06-30", "yearly", "0.1"),
    ("/2024/06/", "2024-06-25", "daily", "0.1"),
    ("/2024/06/page/2/", "2024-06-25", "daily", "0.1"),
    ("/2023/06/01/", "2023-06-30", "yearly", "0.1"),
    ("/2024/06/20/", "2024-06-25", "weekly", "0.1"),
    ("/2024/06/25/", "2024-06-25", "daily", "0.1"),
]


def write_tables(spark, folder: str, rows: dict | None = None) -> str:
    rows = rows or golden_rows()
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1) \
            .write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
