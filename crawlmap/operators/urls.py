"""URL construction as table jobs: content item URLs and listing URLs.

A site's post URLs follow its template (``%year%``, ``%monthnum%``, ``%day%``,
``%hour%``, ``%minute%``, ``%second%``, ``%postname%``, ``%post_id%``,
``%author%``, ``%category%``); pages use their slug path; custom types use
``/<rewrite slug or type>/<slug>``.  The template is data, so substitution is
a chain of ``replace`` expressions evaluated per row, not per site in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNCATEGORIZED = "uncategorized"


def _fill(template: Column, tokens: dict[str, Column]) -> Column:
    out = template
    for token, value in tokens.items():
        out = F.replace(out, F.lit(token), value)
    return out


def post_url(frame_cols: dict, item: dict) -> Column:
    when = item["post_date"]
    tokens = {
        "%year%": F.coalesce(F.date_format(when, "yyyy"), F.lit("0000")),
        "%monthnum%": F.coalesce(F.date_format(when, "MM"), F.lit("00")),
        "%day%": F.coalesce(F.date_format(when, "dd"), F.lit("00")),
        "%hour%": F.coalesce(F.date_format(when, "HH"), F.lit("00")),
        "%minute%": F.coalesce(F.date_format(when, "mm"), F.lit("00")),
        "%second%": F.coalesce(F.date_format(when, "ss"), F.lit("00")),
        "%postname%": item["post_name"],
        "%post_id%": item["id"].cast("string"),
        "%author%": F.coalesce(item["author"], F.lit("")),
        "%category%": F.coalesce(item["category"], F.lit(UNCATEGORIZED)),
    }
    return F.concat(frame_cols["base"], _fill(frame_cols["permalink_structure"], tokens))


def listing_url(base: Column, relative: Column, slash: Column) -> Column:
    """``base/relative`` plus the site's trailing slash."""
    return F.concat(base, F.lit("/"), relative, slash)


def paged_url(listing_loc: Column, page_no: Column, slash: Column) -> Column:
    """Page n of a listing: its URL without the trailing slash + '/page/n' + slash."""
    return F.concat(F.regexp_replace(listing_loc, "/$", ""), F.lit("/page/"),
                    page_no.cast("string"), slash)


def _site_url_parts(frame: DataFrame) -> DataFrame:
    return frame.select("site_id", "base", "slash", "permalink_structure", "front_page_id")


def post_urls(items: DataFrame, frame: DataFrame, users: DataFrame, primary: DataFrame) -> DataFrame:
    """The posts among ``items``, each with its URL ``loc`` from its site's template."""
    authors = users.select("site_id", F.col("id").alias("post_author"), F.col("user_nicename").alias("_author"))
    cats = primary.select("site_id", F.col("post_id").alias("id"), F.col("path").alias("_category"))
    rows = (items.where(F.col("post_type") == "post")
            .join(_site_url_parts(frame), "site_id")
            .join(authors, ["site_id", "post_author"], "left")
            .join(cats, ["site_id", "id"], "left"))
    return rows.select(*items.columns, post_url(
        {"base": F.col("base"), "permalink_structure": F.col("permalink_structure")},
        {"post_date": F.col("post_date"), "post_name": F.col("post_name"), "id": F.col("id"),
         "author": F.col("_author"), "category": F.col("_category")}).alias("loc"))


def page_urls(items: DataFrame, frame: DataFrame, page_tree: DataFrame) -> DataFrame:
    """The pages among ``items``, each with its URL ``loc`` from its slug path; the static front page is the home URL."""
    paths = page_tree.select("site_id", "id", F.col("path").alias("_page_path"))
    return (items.where(F.col("post_type") == "page")
            .join(_site_url_parts(frame), "site_id")
            .join(paths, ["site_id", "id"], "left")
            .select(*items.columns,
                    F.when(F.col("id") == F.col("front_page_id"), F.concat(F.col("base"), F.lit("/")))
                    .otherwise(listing_url(F.col("base"), F.col("_page_path"), F.col("slash")))
                    .alias("loc")))


def custom_urls(items: DataFrame, frame: DataFrame, post_types: DataFrame) -> DataFrame:
    """The custom-type items among ``items``, each with its URL ``loc``: /<rewrite slug or type name>/<slug>."""
    slugs = post_types.select("site_id", "post_type", F.col("rewrite_slug").alias("_rewrite"))
    return (items.where(~F.col("post_type").isin("post", "page"))
            .join(_site_url_parts(frame), "site_id")
            .join(slugs, ["site_id", "post_type"], "left")
            .select(*items.columns,
                    listing_url(F.col("base"),
                                F.concat(F.coalesce(F.col("_rewrite"), F.col("post_type")), F.lit("/"),
                                         F.col("post_name")),
                                F.col("slash")).alias("loc")))


def content_urls(public: DataFrame, frame: DataFrame, users: DataFrame, page_tree: DataFrame,
                 post_types: DataFrame, primary: DataFrame) -> DataFrame:
    """Absolute URL of every public post, page and custom-type item."""
    return (post_urls(public, frame, users, primary)
            .unionByName(page_urls(public, frame, page_tree))
            .unionByName(custom_urls(public, frame, post_types)).select("site_id", "id", "loc"))


def archive_path(grain: Column, period_start: Column) -> Column:
    """'YYYY', 'YYYY/MM' or 'YYYY/MM/DD' for a year, month or day archive."""
    return (F.when(grain == "year", F.date_format(period_start, "yyyy"))
            .when(grain == "month", F.date_format(period_start, "yyyy/MM"))
            .otherwise(F.date_format(period_start, "yyyy/MM/dd")))


def listing_page_sizes(listings: DataFrame, frame: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """Effective page size of each listing: own override, else section override, else the site's."""
    return with_page_sizes(listings, frame, overrides).select("site_id", "section", "listing_key", "page_size")


def with_page_sizes(listings: DataFrame, frame: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """``listings``, with (site_id, section, listing_key) and any other columns, and each one's ``page_size``.

    ``overrides`` has (site_id, section, listing_key, page_size) where a null
    key covers the whole section.
    """
    out = listings.join(frame.select("site_id", "posts_per_page"), "site_id")
    if overrides is not None:
        own = overrides.where(F.col("listing_key").isNotNull()).select(
            "site_id", "section", "listing_key", F.col("page_size").alias("_own"))
        section = (overrides.where(F.col("listing_key").isNull())
                   .groupBy("site_id", "section").agg(F.max("page_size").alias("_section")))
        out = (out.join(own, ["site_id", "section", "listing_key"], "left")
               .join(section, ["site_id", "section"], "left")
               .withColumn("posts_per_page", F.coalesce("_own", "_section", "posts_per_page")))
    return out.select(*listings.columns, F.col("posts_per_page").cast("int").alias("page_size"))
