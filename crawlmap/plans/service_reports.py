"""Reports on how well sitemaps follow their sites: staleness, waits, omissions, label accuracy, index files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlmap.functions.text import day
from crawlmap.operators import eligibility, revisions, terms
from crawlmap.operators.sequence import prefix_scan
from crawlmap.plans.entries import SitemapBuild
from crawlmap.plans.render import SHARD_SIZE, sitemap_shards

#: The longest interval that is not labelled yearly.
BACKTEST_DAYS = 91


def stale_site_report(stale: DataFrame, log: DataFrame, now: str) -> DataFrame:
    """Per stale site and cause, the invalidations since its current publication.

    A site that was never published and never invalidated has one row without a cause.
    """
    sites = stale.select("site_id", "reason", "published_at")
    events = log.where(F.col("ts") <= F.lit(now).cast("timestamp")).select("site_id", "ts", "cause")
    since = sites.select("site_id", F.col("published_at").alias("_since")).join(events, "site_id").where(
        "_since IS NULL OR ts > _since")
    causes = since.groupBy("site_id", "cause").agg(
        F.count("*").alias("invalidations"), F.min("ts").alias("first_at"), F.max("ts").alias("last_at"))
    return sites.join(causes, "site_id", "left").select(
        "site_id", "cause", "reason", "published_at", F.coalesce("invalidations", F.lit(0)).alias("invalidations"),
        "first_at", "last_at")


def refresh_lag(gate: DataFrame, log: DataFrame, published: DataFrame, now: str) -> DataFrame:
    """Per active site, how long invalidations waited for the next successful publication.

    The next publication is a running minimum from the latest event back, computed in slices so
    that a busy site is spread over tasks.
    """
    cutoff = F.lit(now).cast("timestamp")
    events = log.where(F.col("ts") <= cutoff).select(
        "site_id", F.unix_micros("ts").alias("at"), F.lit(1).alias("kind"), F.lit(None).cast("bigint").alias("answer"))
    answers = published.where(F.col("succeeded") & (F.col("published_at") <= cutoff)).select(
        "site_id", F.unix_micros("published_at").alias("at"), F.lit(0).alias("kind"), (-F.unix_micros("published_at")).alias("answer"))
    both = (events.unionByName(answers).join(gate.where("active").select("site_id"), "site_id", "left_semi")
            .withColumn("back", -F.col("at")))
    seen = prefix_scan(both, ["site_id"], ["back", "kind"], value_col="answer", op="max", out_col="next_answer").where("kind = 1")
    wait = (-F.col("next_answer") - F.col("at")) / 1e6
    unanswered = F.col("next_answer").isNull()
    return seen.groupBy("site_id").agg(
        F.count("*").alias("invalidations"), F.count(F.when(unanswered, 1)).alias("waiting"),
        F.timestamp_micros(F.min(F.when(unanswered, F.col("at")))).alias("oldest_waiting"),
        F.avg(wait).alias("mean_wait_seconds"), F.max(wait).alias("max_wait_seconds"))


def omission_reasons(build: SitemapBuild) -> DataFrame:
    """The first reason that keeps each content item without an entry of its own out of the sitemap."""
    posts = build.posts.where("post_type <> 'revision'").select("site_id", "id", "post_type", "post_status", "post_password")
    sites = build.frame.select("site_id", "active", "lists_entries", "inc_custom_posts", "front_page_id", "blog_page_id")
    custom = eligibility.custom_types(build.t.post_types).select("site_id", "post_type", F.lit(True).alias("custom")).distinct()

    def marked(ids: DataFrame, name: str) -> DataFrame:
        return ids.select("site_id", "id").distinct().withColumn(name, F.lit(True))

    rows = (posts.join(sites, "site_id", "left").join(custom, ["site_id", "post_type"], "left")
            .join(marked(eligibility.redirected_ids(build.t.postmeta), "redirected"), ["site_id", "id"], "left")
            .join(marked(eligibility.hidden_ids(build.t.postmeta), "hidden"), ["site_id", "id"], "left")
            .join(marked(build.exclusions.select("site_id", F.col("post_id").alias("id")), "excluded"), ["site_id", "id"], "left"))
    own_type = F.col("post_type").isin("post", "page")
    reason = F.lit(None).cast("string")
    for name, holds in reversed([
        ("inactive_site", ~F.coalesce("active", F.lit(False))),
        ("private_site", ~F.coalesce("lists_entries", F.lit(False))),
        ("type", ~own_type & F.col("custom").isNull()),
        ("status", F.col("post_status") != "publish"),
        ("password", F.coalesce("post_password", F.lit("")) != ""),
        ("section_off", ~own_type & ~F.coalesce("inc_custom_posts", F.lit(False))),
        ("redirect", F.col("redirected").isNotNull()),
        ("hidden", F.col("hidden").isNotNull()),
        ("excluded", F.col("excluded").isNotNull()),
        ("front_or_blog", (F.col("post_type") == "page") & F.coalesce(F.col("id").isin(F.col("front_page_id"), F.col("blog_page_id")), F.lit(False))),
    ]):
        reason = F.when(holds, name).otherwise(reason)
    return rows.withColumn("reason", reason).where("reason IS NOT NULL").select("site_id", "id", "post_type", "reason")


def frequency_backtest(posts: DataFrame, post_types: DataFrame, as_of: str) -> DataFrame:
    """Label items as of ``BACKTEST_DAYS`` ago and count the days they changed since, per site and label."""
    end = F.lit(as_of).cast("date")
    cut = posts.sparkSession.range(1).select(F.date_sub(end, BACKTEST_DAYS).cast("string")).first()[0]
    day = F.to_date("post_date")
    known = posts.where((F.col("post_type") != "revision") | (day <= F.lit(cut).cast("date")))
    items = eligibility.public_content(posts, post_types).where(day <= F.lit(cut).cast("date"))
    labels = revisions.revision_cadence(items, known, cut).select("site_id", "id", "changefreq")
    later = posts.where((F.col("post_type") == "revision") & (day > F.lit(cut).cast("date")) & (day <= end)).select(
        "site_id", F.col("post_parent").alias("id"), day.alias("changed_on"))
    changes = (later.join(items.select("site_id", "id", day.alias("published_on")), ["site_id", "id"])
               .where(F.datediff("changed_on", "published_on") > 2).groupBy("site_id", "id").agg(F.countDistinct("changed_on").alias("days")))
    total = F.coalesce(F.sum("days"), F.lit(0))
    return labels.join(changes, ["site_id", "id"], "left").groupBy("site_id", "changefreq").agg(
        F.count("*").alias("items"), F.count("days").alias("changed_items"), total.alias("changes"),
        F.when(total > 0, F.lit(float(BACKTEST_DAYS)) * F.count("*") / total).alias("days_per_change"))


def sitemap_index_entries(ordered: DataFrame, sites: DataFrame, shard_size: int = SHARD_SIZE) -> DataFrame:
    """URL and last change of every shard that a site's index file lists."""
    indexed = sitemap_shards(ordered, shard_size).where("needs_index").select("site_id", "shard_no")
    latest = ordered.groupBy("site_id", F.ceil(F.col("seq") / F.lit(shard_size)).cast("int").alias("shard_no")).agg(
        F.max("lastmod").alias("lastmod"))
    loc = F.concat(F.regexp_replace("home", "/+$", ""), F.lit("/sitemap-"), F.col("shard_no"), F.lit(".xml"))
    return indexed.join(latest, ["site_id", "shard_no"]).join(sites.select("site_id", "home"), "site_id").select(
        "site_id", "shard_no", loc.alias("loc"), "lastmod")


def recrawl_list(build: SitemapBuild, saves: DataFrame, current: DataFrame, now: str) -> DataFrame:
    """Sitemap entries that saves have touched since their site's current publication.

    A save touches its item's own entry and, for a post, every page of the listings that show it.
    Saves are counted per item and then per listing before they meet the entries.
    """
    since = current.select("site_id", "published_at")
    edits = (saves.where(F.col("ts") <= F.lit(now).cast("timestamp")).join(since, "site_id", "left")
             .where("published_at IS NULL OR ts > published_at")
             .groupBy("site_id", F.col("post_id").alias("id")).agg(F.count("*").alias("saves"), F.max("ts").alias("last_save")))
    items = (build.posts.select("site_id", "id", "post_type", "post_author", day(F.col("post_date")).alias("published_on"))
             .join(edits, ["site_id", "id"]).join(build.frame.select("site_id", "front_page_id", "blog_page_id"), "site_id"))

    is_post = F.col("post_type") == "post"
    own = F.when(is_post, "posts").when(F.col("post_type") == "page", "pages").otherwise("custom_types")
    touched = [(F.lit(True), own, F.col("id")), (F.col("id") == F.col("front_page_id"), F.lit("home"), F.lit("home")),
               (is_post | (F.col("id") == F.col("blog_page_id")), F.lit("blog"), F.lit("blog")),
               (is_post, F.lit("authors"), F.col("post_author"))]
    touched += [(is_post & F.col("published_on").isNotNull(), F.lit(f"{unit}s"),
                 F.date_format(F.date_trunc(unit, "published_on"), "yyyy-MM-dd")) for unit in ("year", "month", "day")]
    keys = F.array(*(F.when(holds, F.struct(section.alias("section"), key.cast("string").alias("item_key")))
                     for holds, section, key in touched))
    direct = items.select("site_id", "saves", "last_save", F.explode(keys).alias("k")).where("k IS NOT NULL").select(
        "site_id", "k.section", "k.item_key", "saves", "last_save")
    posts = items.where(is_post).select("site_id", F.col("id").alias("post_id"), "saves", "last_save")
    in_terms = (terms.linked_terms(posts, build.t.term_relationships, build.t.term_taxonomy)
                .dropDuplicates(["site_id", "taxonomy", "term_id", "post_id"])
                .select("site_id", F.when(F.col("taxonomy") == "category", "categories").otherwise("tags").alias("section"),
                        F.col("term_id").cast("string").alias("item_key"), "saves", "last_save"))
    changed = direct.unionByName(in_terms).groupBy("site_id", "section", "item_key").agg(
        F.sum("saves").alias("saves"), F.max("last_save").alias("last_save"))
    entries = build.sitemap_entries().where("section <> 'extras'").select("site_id", "section", "item_key", "page_no", "loc")
    return entries.join(changed, ["site_id", "section", "item_key"]).select(
        "site_id", "section", "item_key", "page_no", "loc", "saves", "last_save")
