"""Stored daily totals follow random edits of the posts and give the same statistics as a full pass."""

import datetime as dt
import os
import random
import tempfile

from crawlmap.operators import stats
from crawlmap.sources.tables import SCHEMAS, content_scan

AS_OF = "2024-06-30"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_totals_follow_edits(spark):
    rng = random.Random(4)

    def post(site, number):
        day = None if rng.random() < 0.05 else dt.datetime(2024, rng.randint(1, 6), rng.randint(1, 28), 9)
        changed = rng.choice([day, dt.datetime(2024, 6, rng.randint(1, 28), 9)])
        return (site, number, rng.randrange(4), "p", rng.choice(["post", "post", "page"]), rng.choice(["publish", "publish", "draft"]),
                rng.choice(["", "", "x"]), 0, day, changed)

    posts = {(site, number): post(site, number) for site in (1, 2, 3) for number in range(60)}
    posts[(4, 1)] = (4, 1, 1, "only", "post", "publish", "", 0, dt.datetime(2023, 3, 3, 9), dt.datetime(2023, 3, 4, 9))

    def frame():
        return content_scan(spark.createDataFrame(list(posts.values()), SCHEMAS["posts"]))

    path = tempfile.mkdtemp(prefix="crawlmap-totals-") + "/totals"
    stats.write_totals(frame(), path)
    for _ in range(3):
        changed, before = [], _files(path)
        month = rng.randint(1, 6)
        for key in [k for k, p in posts.items() if p[8] is not None and p[8].month == month][:10] + [(4, 1)]:
            if key in posts:
                changed.append((key[0], posts.pop(key)[8]))
                if rng.random() < 0.7 and key != (4, 1):
                    posts[key] = post(*key)
                    changed.append((key[0], posts[key][8]))
        totals = stats.update_totals(frame(), spark.createDataFrame(changed, "site_id bigint, post_date timestamp_ntz"), path)
        for statistic in (stats.blog_stats, stats.author_stats, stats.archive_stats):
            assert _rows(statistic(totals, AS_OF)) == _rows(statistic(stats.daily_totals(frame()), AS_OF))
        touched = {"undated" if day is None else day.strftime("%Y-%m") for _, day in changed}
        rewritten = {os.path.basename(os.path.dirname(name)).removeprefix("month=") for name in before - _files(path)}
        assert rewritten <= touched
    assert stats.update_totals(frame(), spark.createDataFrame([], "site_id bigint, post_date timestamp_ntz"), path).count() == totals.count()
