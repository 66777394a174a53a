"""Which content items may appear in a sitemap.

An item is *public* when it is published (status exactly 'publish'), has no
password, and is a post, a page or an item of a public custom type.  Public
items are then thinned by three markers: a redirect, the widget-exclusion
flag without its exception, and the site's exclusion id list.  Each filter is
an anti-join against a table reduced to one row per (site, post) first, so
repeated meta rows never multiply anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REDIRECT_KEY = "_redirect_url"
HIDE_KEY = "_widgets_exclude"
UNHIDE_KEY = "_widgets_exception"

PUBLIC_COLUMNS = ["site_id", "id", "post_type", "post_author", "post_name", "post_parent",
                  "post_date", "post_modified"]


def is_published():
    return (F.col("post_status") == "publish") & (F.coalesce(F.col("post_password"), F.lit("")) == "")


def custom_types(post_types: DataFrame, exclude_types=()) -> DataFrame:
    """Public, non-built-in content types per site, with their registration order."""
    types = post_types.where(F.col("is_public") & ~F.col("is_builtin"))
    if exclude_types:
        types = types.where(~F.col("post_type").isin(*exclude_types))
    return types.select("site_id", "post_type", "type_order", "rewrite_slug")


def public_content(posts: DataFrame, post_types: DataFrame) -> DataFrame:
    """Published, unprotected posts, pages and public custom-type items (one row each)."""
    wanted = custom_types(post_types).select("site_id", "post_type", F.lit(True).alias("_custom"))
    return (posts.where(is_published())
            .join(wanted, ["site_id", "post_type"], "left")
            .where(F.col("post_type").isin("post", "page") | F.col("_custom").isNotNull())
            .select(*PUBLIC_COLUMNS))


def redirected_ids(postmeta: DataFrame) -> DataFrame:
    """(site_id, id) of items carrying a redirect marker (exact, case-sensitive key)."""
    return (postmeta.where(F.col("meta_key") == REDIRECT_KEY)
            .select("site_id", F.col("post_id").alias("id")).distinct())


def hidden_ids(postmeta: DataFrame) -> DataFrame:
    """(site_id, id) of items hidden by the exclusion marker without the exception marker."""
    return (postmeta.where(F.col("meta_key").isin(HIDE_KEY, UNHIDE_KEY))
            .groupBy("site_id", F.col("post_id").alias("id"))
            .agg(F.bool_or(F.col("meta_key") == HIDE_KEY).alias("hide"),
                 F.bool_or(F.col("meta_key") == UNHIDE_KEY).alias("unhide"))
            .where(F.col("hide") & ~F.col("unhide"))
            .select("site_id", "id"))


def drop_redirects(items: DataFrame, postmeta: DataFrame) -> DataFrame:
    return items.join(redirected_ids(postmeta), ["site_id", "id"], "left_anti")


def drop_hidden(items: DataFrame, postmeta: DataFrame) -> DataFrame:
    return items.join(hidden_ids(postmeta), ["site_id", "id"], "left_anti")


def drop_excluded(items: DataFrame, exclusions: DataFrame, roles: DataFrame) -> DataFrame:
    """Drop ids in the site's exclusion list, and the front and blog page from pages.

    Children of a dropped page stay.
    """
    excluded = exclusions.select("site_id", F.col("post_id").alias("id"))
    kept = items.join(excluded, ["site_id", "id"], "left_anti")
    special = roles.select("site_id", "front_page_id", "blog_page_id")
    return (kept.join(special, "site_id", "left")
            .where((F.col("post_type") != "page")
                   | ~F.coalesce(F.col("id").isin(F.col("front_page_id"), F.col("blog_page_id")),
                                 F.lit(False)))
            .drop("front_page_id", "blog_page_id"))


def eligible_content(public: DataFrame, postmeta: DataFrame, exclusions: DataFrame,
                     roles: DataFrame) -> DataFrame:
    """Public items that survive the redirect, hidden and exclusion filters."""
    return drop_excluded(drop_hidden(drop_redirects(public, postmeta), postmeta), exclusions, roles)


def custom_type_content(posts: DataFrame, post_types: DataFrame, exclude_types=()) -> DataFrame:
    """Public items of every public, non-built-in type, with the type's registration order."""
    return with_type_order(posts.where(is_published()), post_types, exclude_types).select("site_id", "id", "post_type", "type_order")


def with_type_order(items: DataFrame, post_types: DataFrame, exclude_types=()) -> DataFrame:
    """The items of public, non-built-in types, each with its type's registration order."""
    return (items.join(custom_types(post_types, exclude_types).drop("rewrite_slug"), ["site_id", "post_type"])
            .select(*items.columns, "type_order"))


def page_children(posts: DataFrame) -> DataFrame:
    """For every page (any status): number of published child pages, one level deep."""
    pages = posts.where(F.col("post_type") == "page")
    counts = (pages.where(F.col("post_status") == "publish")
              .groupBy("site_id", F.col("post_parent").alias("id"))
              .agg(F.count("*").alias("children")))
    return (pages.select("site_id", "id")
            .join(counts, ["site_id", "id"], "left")
            .select("site_id", "id", F.coalesce(F.col("children"), F.lit(0)).alias("children"))
            .withColumn("has_children", F.col("children") > 0))


def page_priority(public: DataFrame, posts: DataFrame) -> DataFrame:
    """0.4 for root pages or pages with a published child page, 0.8 for nested leaves."""
    return with_priority(public, posts).select("site_id", "id", "has_children", "priority")


def with_priority(items: DataFrame, posts: DataFrame) -> DataFrame:
    """The pages among ``items``, each with its priority and whether it has a published child page."""
    children = page_children(posts).select("site_id", "id", "has_children")
    return (items.where(F.col("post_type") == "page")
            .join(children, ["site_id", "id"], "left")
            .select(*items.columns,
                    F.coalesce(F.col("has_children"), F.lit(False)).alias("has_children"),
                    F.when((F.col("post_parent") == 0) | F.coalesce(F.col("has_children"), F.lit(False)),
                           F.lit("0.4")).otherwise(F.lit("0.8")).cast("decimal(2,1)").alias("priority")))
