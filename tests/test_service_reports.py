"""Laws that tie the service reports to the jobs they explain, on plain and on faulty tables."""

from collections import Counter

import pytest

from conftest import data_dir
from crawlmap import jobs


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request):
    return data_dir(request.param)


def test_every_item_is_listed_once_or_has_a_reason(spark, tables_dir):
    items = {(r.site_id, r.id) for r in jobs.content_scan(spark, tables_dir).where("post_type <> 'revision'").collect()}
    omitted = Counter((r.site_id, r.id) for r in jobs.omission_reasons(spark, tables_dir).collect())
    listed = Counter()
    for job in (jobs.page_entries, jobs.post_entries, jobs.custom_post_entries):
        rows = job(spark, tables_dir)
        key = "id" if "id" in rows.columns else "item_key"
        listed += Counter((r.site_id, int(r[key])) for r in rows.collect())
    assert omitted + listed == Counter(dict.fromkeys(items, 1))


def test_waits_match_a_plain_search(spark, tables_dir):
    now = jobs.DEFAULT_NOW
    active = {r.site_id for r in jobs.site_gate(spark, tables_dir).where("active").collect()}
    cutoff = spark.sql(f"SELECT timestamp'{now}'").first()[0]
    log = [(r.site_id, r.ts) for r in jobs.invalidation_log(spark, tables_dir).collect() if r.ts <= cutoff and r.site_id in active]
    done = [(r.site_id, r.published_at) for r in jobs.tables(spark, tables_dir).published_files.where("succeeded").collect()
            if r.published_at <= cutoff]
    waits, open_ones = {}, Counter()
    for site, ts in log:
        answers = [at for s, at in done if s == site and at >= ts]
        waits.setdefault(site, [])
        if answers:
            waits[site].append((min(answers) - ts).total_seconds())
        else:
            open_ones[site] += 1
    found = {r.site_id: r for r in jobs.refresh_lag(spark, tables_dir).collect()}
    assert set(found) == set(waits)
    for site, row in found.items():
        assert (row.invalidations, row.waiting) == (len(waits[site]) + open_ones[site], open_ones[site])
        assert row.max_wait_seconds == (max(waits[site]) if waits[site] else None)
        if waits[site]:
            assert row.mean_wait_seconds == pytest.approx(sum(waits[site]) / len(waits[site]))


def test_stale_report_ends_with_the_last_invalidation(spark, tables_dir):
    stale = {r.site_id: r.last_invalidated for r in jobs.stale_sites(spark, tables_dir).collect()}
    last = {}
    for row in jobs.stale_site_report(spark, tables_dir).collect():
        assert (row.invalidations == 0) == (row.cause is None)
        last[row.site_id] = max(filter(None, [last.get(row.site_id), row.last_at]), default=None)
    assert last == stale


def test_index_lists_every_shard(spark, tables_dir):
    shards = jobs.sitemap_shards(spark, tables_dir, shard_size=40).where("needs_index")
    index = jobs.sitemap_index_entries(spark, tables_dir, shard_size=40).collect()
    assert {(r.site_id, r.shard_no) for r in index} == {(r.site_id, r.shard_no) for r in shards.collect()}
    assert len({r.loc for r in index}) == len(index) or len({(r.site_id, r.loc) for r in index}) == len(index)


def test_backtest_counts_every_old_public_item(spark, tables_dir):
    rows = jobs.frequency_backtest(spark, tables_dir).collect()
    old = jobs.public_content(spark, tables_dir).select("site_id", "id").join(
        jobs.content_scan(spark, tables_dir).where("to_date(post_date) <= date_sub(date'2026-07-01', 91)").select("site_id", "id"), ["site_id", "id"])
    assert sum(r["items"] for r in rows) == old.count()
    assert all(r.changed_items <= r.changes and r.changed_items <= r["items"] for r in rows)


def test_recrawl_list_matches_a_walk_over_saves(spark, tables_dir):
    now = spark.sql(f"SELECT timestamp'{jobs.DEFAULT_NOW}'").first()[0]
    t = jobs.tables(spark, tables_dir)
    published = {}
    for row in t.published_files.collect():
        if row.succeeded and row.published_at <= now:
            published[row.site_id] = max(row.published_at, published.get(row.site_id, row.published_at))
    posts = {(r.site_id, r.id): r for r in t.posts.where("post_type <> 'revision'").collect()}
    roles = {r.site_id: r for r in jobs.front_page_roles(spark, tables_dir).collect()}
    names = {"category": "categories", "post_tag": "tags"}
    taxa = {(r.site_id, r.term_taxonomy_id): (names[r.taxonomy], str(r.term_id)) for r in t.term_taxonomy.collect() if r.taxonomy in names}
    listed_in = {}
    for row in t.term_relationships.collect():
        if (row.site_id, row.term_taxonomy_id) in taxa:
            listed_in.setdefault((row.site_id, row.object_id), set()).add(taxa[row.site_id, row.term_taxonomy_id])
    touched = {}
    for save in {r.event_id: r for r in jobs.relevant_saves(spark, tables_dir).collect()}.values():
        item = posts.get((save.site_id, save.post_id))
        if item is None or save.ts > now or save.site_id in published and save.ts <= published[save.site_id]:
            continue
        keys = {({"post": "posts", "page": "pages"}.get(item.post_type, "custom_types"), str(item.id))}
        keys |= {(name, name) for name, page in (("home", roles[item.site_id].front_page_id), ("blog", roles[item.site_id].blog_page_id))
                 if page == item.id}
        if item.post_type == "post":
            keys |= {("blog", "blog"), ("authors", str(item.post_author))} | listed_in.get((item.site_id, item.id), set())
            if item.post_date:
                keys |= {("years", f"{item.post_date:%Y}-01-01"), ("months", f"{item.post_date:%Y-%m}-01"), ("days", f"{item.post_date:%Y-%m-%d}")}
        for key in keys:
            touched.setdefault((item.site_id, *key), []).append(save.ts)
    want = Counter()
    for e in jobs.sitemap_entries(spark, tables_dir).where("section <> 'extras'").collect():
        times = touched.get((e.site_id, e.section, e.item_key))
        if times:
            want[e.site_id, e.section, e.item_key, e.page_no, e.loc, len(times), max(times)] += 1
    assert want and Counter(tuple(r) for r in jobs.recrawl_list(spark, tables_dir).collect()) == want
