"""Monitoring views over built sitemaps, for operating crawl plans across many sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlmap.functions.text import home_host
from crawlmap.session import broadcast_if_small, cut_lineage, stored

MAX_URL_LENGTH = 2048
EXACT_BELOW = 1000
SKETCH_LOG_SIZE = 16


def section_frequency_summary(entries: DataFrame) -> DataFrame:
    """Per site, section and frequency: listing/item entries and extra listing pages."""
    return (entries.groupBy("site_id", "section", "changefreq")
            .agg(F.count(F.when(F.col("page_no") == 1, 1)).alias("entries"),
                 F.count(F.when(F.col("page_no") > 1, 1)).alias("extra_pages")))


def duplicate_locations(entries: DataFrame) -> DataFrame:
    """URLs listed more than once in a site's sitemap, with the sections listing them."""
    return (entries.groupBy("site_id", "loc")
            .agg(F.count("*").alias("copies"), F.sort_array(F.collect_set("section")).alias("sections"))
            .where(F.col("copies") >= 2))


def invalid_locations(ordered: DataFrame, sites: DataFrame) -> DataFrame:
    """Entries a crawler would reject, with the first failing reason."""
    homes = sites.select("site_id", home_host(F.col("home")).alias("_home_host"))
    loc = F.col("loc")
    reason = (F.when(~F.lower(loc).startswith("http://") & ~F.lower(loc).startswith("https://"),
                     F.lit("not_absolute"))
              .when(loc.rlike("[ \\t\\r\\n]"), F.lit("whitespace"))
              .when(F.length(loc) > MAX_URL_LENGTH, F.lit("too_long"))
              .when(home_host(loc) != F.col("_home_host"), F.lit("other_host")))
    return (ordered.join(homes, "site_id", "left")
            .withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("site_id", "seq", "section", "loc", "reason"))


def _first_per_loc(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each URL's first entry on either side, null where a side lacks it; both sides meet in one shuffle and one sort."""
    values = F.struct("lastmod", "changefreq", "priority").alias("v")
    rows = old.select("site_id", "loc", F.col("place").alias("_old_place"), F.lit(None).cast("bigint").alias("_new_place"), values).unionByName(
        new.select("site_id", "loc", F.lit(None).cast("bigint").alias("_old_place"), F.col("seq").alias("_new_place"), values))
    return rows.repartition("site_id", "loc").groupBy("site_id", "loc").agg(
        F.min_by("v", "_old_place").alias("_old"), F.min_by("v", "_new_place").alias("_new"))


def sitemap_changes(old: DataFrame, new: DataFrame, sites: DataFrame) -> DataFrame:
    """Added, removed and changed URLs between published files and a fresh build of the same sites.

    ``old`` are ``published_entries``, ``new`` are ordered entries, and ``sites`` tells by
    ``mobile_sitemap`` whose files hold no frequency and priority to compare.
    """
    same = F.col("_old.lastmod").eqNullSafe(F.col("_new.lastmod")) & (F.col("mobile_sitemap") | (
        F.col("_old.changefreq").eqNullSafe(F.col("_new.changefreq")) & F.col("_old.priority").eqNullSafe(F.col("_new.priority"))))
    change = (F.when(F.col("_old").isNull(), F.lit("added"))
              .when(F.col("_new").isNull(), F.lit("removed"))
              .when(~same, F.lit("changed")))
    return (_first_per_loc(old, new)
            .join(sites.select("site_id", "mobile_sitemap"), "site_id")
            .withColumn("change", change).where(F.col("change").isNotNull())
            .select("site_id", "loc", "change"))


def url_sketches(entries: DataFrame) -> DataFrame:
    """A theta sketch of the distinct URLs of each site and section, half a megabyte at most.

    Kept from each build, sketches tell how much two builds differ without the files of either.
    """
    return entries.groupBy("site_id", "section").agg(F.theta_sketch_agg("loc", SKETCH_LOG_SIZE).alias("urls"))


def url_churn(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct URLs of two builds by their ``url_sketches``, and how many were added and removed between them.

    Exact up to 65,536 URLs of a section; beyond, the error is below one percent of the larger side
    in 95 of 100 cases.
    """
    both = old.select("site_id", "section", F.col("urls").alias("_old")).join(
        new.select("site_id", "section", F.col("urls").alias("_new")), ["site_id", "section"], "full")

    def count(sketch, missing=None):
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0) if missing is None else F.theta_sketch_estimate(missing), F.lit(0)).cast("double")

    return both.select("site_id", "section", count("_old").alias("old_urls"), count("_new").alias("new_urls"),
                       count(F.theta_difference("_new", "_old"), "_new").alias("added"),
                       count(F.theta_difference("_old", "_new"), "_old").alias("removed"))


def unused_exclusions(exclusions: DataFrame, posts: DataFrame) -> DataFrame:
    """Exclusion ids that match no non-revision content of their site."""
    ids = posts.where(F.col("post_type") != "revision").select("site_id", F.col("id").alias("post_id"))
    return exclusions.join(ids, ["site_id", "post_id"], "left_anti")


def entry_count_estimate(entries: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct URLs per site (HyperLogLog++), exact for small sites.

    The (site, URL) pairs are materialised once; one sketch pass covers all
    sites, and only sites whose sketch says fewer than ``EXACT_BELOW`` (with a
    safety margin) get an exact distinct count.
    """
    entries = stored(entries.select("site_id", "loc"))
    sketch = cut_lineage(entries.groupBy("site_id").agg(F.approx_count_distinct("loc", relative_sd).alias("_approx")))
    small = sketch.where(F.col("_approx") < EXACT_BELOW * 1.5).select("site_id")
    exact = (entries.join(broadcast_if_small(small), "site_id", "left_semi")
             .groupBy("site_id").agg(F.countDistinct("loc").alias("_exact")))
    return (sketch.join(exact, "site_id", "left")
            .select("site_id", F.when(F.col("_exact") < EXACT_BELOW, F.col("_exact"))
                    .otherwise(F.col("_approx")).cast("double").alias("estimate")))


def cadence_quantiles(cadence: DataFrame, public: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of posts' days per change, per site."""
    posts = public.where(F.col("post_type") == "post").select("site_id", "id")
    rows = cadence.join(posts, ["site_id", "id"]).where(F.col("interval_days").isNotNull())
    q = F.percentile_approx("interval_days", [0.5, 0.9], accuracy)
    return (rows.groupBy("site_id").agg(F.count("*").alias("n"), q.alias("_q"))
            .select("site_id", "n", F.col("_q")[0].cast("decimal(20,4)").alias("p50"),
                    F.col("_q")[1].cast("decimal(20,4)").alias("p90")))
