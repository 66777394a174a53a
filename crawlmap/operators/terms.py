"""Categories and tags: direct membership, activity and per-term statistics.

Category use is heavily skewed (one category may hold most of a site's
posts).  Joins therefore start from posts (keyed by post id, which spreads
well) and reach the small taxonomy table last, and statistics are partial
aggregates that Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlmap.functions.frequency import days_per_change
from crawlmap.functions.text import day

TAXONOMIES = ("category", "post_tag")


def linked_terms(posts: DataFrame, term_relationships: DataFrame, term_taxonomy: DataFrame) -> DataFrame:
    """``posts`` (site_id, post_id, ...) with each category and tag they are directly linked to."""
    taxa = (term_taxonomy.where(F.col("taxonomy").isin(*TAXONOMIES))
            .select("site_id", "term_taxonomy_id", "taxonomy", "term_id"))
    rel = term_relationships.select("site_id", F.col("object_id").alias("post_id"), "term_taxonomy_id")
    return (posts.join(rel, ["site_id", "post_id"])
            .join(taxa, ["site_id", "term_taxonomy_id"]))


def public_posts(posts: DataFrame) -> DataFrame:
    """Published, unprotected rows of type 'post'."""
    return posts.where((F.col("post_type") == "post") & (F.col("post_status") == "publish")
                       & (F.coalesce(F.col("post_password"), F.lit("")) == ""))


def term_membership(posts: DataFrame, term_relationships: DataFrame, term_taxonomy: DataFrame) -> DataFrame:
    """Distinct direct links (site_id, taxonomy, term_id, post_id) of public posts to terms."""
    linked = linked_terms(public_posts(posts).select("site_id", F.col("id").alias("post_id")), term_relationships, term_taxonomy)
    return linked.select("site_id", "taxonomy", "term_id", "post_id").distinct()


def term_totals(posts: DataFrame, term_relationships: DataFrame, term_taxonomy: DataFrame) -> DataFrame:
    """Per term that a published post (any password) links to: its public posts, their last change and first day.

    Categories take their last change from publication days, tags from
    modification days.
    """
    published = posts.where((F.col("post_type") == "post") & (F.col("post_status") == "publish")).select(
        "site_id", F.col("id").alias("post_id"), (F.coalesce(F.col("post_password"), F.lit("")) == "").alias("_public"),
        day(F.col("post_date")).alias("_published"), day(F.col("post_modified")).alias("_modified"))
    members = (linked_terms(published, term_relationships, term_taxonomy)
               .dropDuplicates(["site_id", "taxonomy", "term_id", "post_id"]))
    changed = F.when(F.col("taxonomy") == "category", F.col("_published")).otherwise(F.col("_modified"))
    return members.groupBy("site_id", "taxonomy", "term_id").agg(
        F.count(F.when(F.col("_public"), 1)).alias("num_posts"), F.max(F.when(F.col("_public"), changed)).alias("lastmod"),
        F.min(F.when(F.col("_public"), F.col("_published"))).alias("first_day"))


def term_stats(totals: DataFrame, as_of: str) -> DataFrame:
    """Per term with public posts, from ``term_totals``: count, last change day and days per post."""
    age = F.datediff(F.lit(as_of).cast("date"), F.col("first_day"))
    return totals.where("num_posts > 0").select("site_id", "taxonomy", "term_id", "num_posts", "lastmod",
                                                days_per_change(age, F.col("num_posts")).alias("interval_days"))


def active_terms(totals: DataFrame, terms: DataFrame, sites: DataFrame, category_tree: DataFrame) -> DataFrame:
    """Terms that are not empty: used directly (in ``term_totals``), or (categories) through a descendant.

    Every category on the upward walk of a used category is active.  The
    site's main category is left out.
    """
    used = totals.select("site_id", "taxonomy", "term_id")
    tags = used.where(F.col("taxonomy") == "post_tag")
    cats = (used.where(F.col("taxonomy") == "category")
            .join(category_tree.select("site_id", F.col("id").alias("term_id"), "ancestors"),
                  ["site_id", "term_id"])
            .select("site_id", F.lit("category").alias("taxonomy"),
                    F.explode("ancestors").alias("term_id"))
            .distinct())
    main = sites.select("site_id", F.col("main_cat_id").alias("_main"))
    cats = (cats.join(main, "site_id", "left")
            .where(F.col("_main").isNull() | (F.col("_main") == 0) | (F.col("term_id") != F.col("_main")))
            .drop("_main"))
    slugs = terms.select("site_id", "term_id", "slug")
    return (cats.unionByName(tags)
            .join(slugs, ["site_id", "term_id"], "left")
            .select("site_id", "taxonomy", "term_id", "slug"))


def primary_categories(posts: DataFrame, term_relationships: DataFrame, term_taxonomy: DataFrame,
                       category_paths: DataFrame, sites: DataFrame | None = None) -> DataFrame:
    """For each public post in a category: the lowest category id and its slug path.

    When ``sites`` is given, only sites whose URL template uses the category
    are computed.
    """
    if sites is not None:
        wanted = sites.where(F.col("permalink_structure").contains("%category%")).select("site_id")
        posts = posts.join(wanted, "site_id", "left_semi")
    members = term_membership(posts, term_relationships, term_taxonomy)
    first = (members.where(F.col("taxonomy") == "category")
             .groupBy("site_id", "post_id").agg(F.min("term_id").alias("term_id")))
    return (first.join(category_paths.select("site_id", "term_id", "path"), ["site_id", "term_id"], "left")
            .select("site_id", "post_id", "term_id", "path"))
