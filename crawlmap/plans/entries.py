"""Sitemap entry generators and the whole-sitemap plan.

``SitemapBuild`` holds one build's inputs (content tables, ``as_of``, page
size overrides, URL rewrite) and exposes each section as a DataFrame.  Shared
intermediate results (public items, cadences, trees, URLs) are built once per
build, so the flagship plan reuses their exchanges instead of re-scanning.

Internal entry rows carry sort keys next to the public columns:
``(_rank, _a1, _a2, _s, _b1, page_no)`` gives document order within a site,
``_content`` marks content URLs (blog page, pages, posts, custom types) for
the URL rewrite hook, and ``_count`` is the listing's item count used for
extra listing pages.
"""

from __future__ import annotations

from functools import cached_property
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlmap.functions.frequency import (PRIORITY_TYPE, SECTION_RANK, frequency_label,
                                          label_raw_frequency, priority)
from crawlmap.functions.text import day
from crawlmap.operators import eligibility, revisions, stats, terms, trees, urls
from crawlmap.sources import settings as cfg
from crawlmap.session import broadcast_if_small, clustered, cut_lineage
from crawlmap.sources.tables import ContentTables

ENTRY_COLUMNS = ["site_id", "section", "item_key", "page_no", "loc", "lastmod", "changefreq", "priority"]
SORT_COLUMNS = ["_rank", "_a1", "_a2", "_s", "_b1"]
INTERNAL_COLUMNS = ENTRY_COLUMNS + SORT_COLUMNS + ["_content", "_count"]

#: Parts of a build that do not depend on its date.
DATELESS = ("posts", "frame", "listed", "settings", "exclusions", "roles", "public", "page_tree", "category_tree", "category_paths",
            "primary_categories", "url_authors", "content_urls", "daily_totals", "term_totals", "active_terms", "front_pages")

EXTENSION = ["site_id", "loc", "lastmod", "changefreq", "priority"]

LISTING_SECTIONS = ("blog", "categories", "tags", "authors", "years", "months", "days")


def _entry(df: DataFrame, section: str | Column, item_key: Column, loc: Column, lastmod: Column,
           changefreq: Column, prio: Column, a1=None, a2=None, s=None, b1=None,
           content: bool | Column = False, count: Column | None = None) -> DataFrame:
    sec = F.lit(section) if isinstance(section, str) else section
    rank = F.lit(SECTION_RANK[section]) if isinstance(section, str) else \
        F.when(sec == "years", 9).when(sec == "months", 10).otherwise(11)
    null_long = F.lit(None).cast("bigint")
    return df.select(
        F.col("site_id"), sec.alias("section"), item_key.cast("string").alias("item_key"),
        F.lit(1).alias("page_no"), loc.alias("loc"), lastmod.cast("date").alias("lastmod"),
        changefreq.alias("changefreq"), prio.cast(PRIORITY_TYPE).alias("priority"),
        rank.alias("_rank"),
        (a1 if a1 is not None else null_long).cast("bigint").alias("_a1"),
        (a2 if a2 is not None else null_long).cast("bigint").alias("_a2"),
        (s if s is not None else F.lit(None)).cast("string").alias("_s"),
        (b1 if b1 is not None else null_long).cast("bigint").alias("_b1"),
        (content if isinstance(content, Column) else F.lit(content)).alias("_content"),
        (count if count is not None else null_long).cast("bigint").alias("_count"))


def identity_rewrite(loc: Column) -> Column:
    return loc


def https_rewrite(loc: Column) -> Column:
    """Example URL rewrite: a leading 'http://' becomes 'https://'."""
    return F.regexp_replace(loc, "^http://", "https://")


class SitemapBuild:
    """All sections of the sitemaps of every site in ``tables`` at ``as_of``."""

    def __init__(self, tables: ContentTables, as_of: str, page_size_overrides: DataFrame | None = None,
                 rewrite: Callable[[Column], Column] | None = None, totals: DataFrame | None = None,
                 extension: Callable | None = None):
        self.t = tables
        self.as_of = as_of
        self.overrides = page_size_overrides
        self.rewrite = rewrite
        self.totals = totals
        self.extension = extension

    def at(self, as_of: str) -> SitemapBuild:
        """The build of the same tables at another date; what this one has made that holds for any date is not made again."""
        other = SitemapBuild(self.t, as_of, self.overrides, self.rewrite, self.totals, self.extension)
        vars(other).update({name: made for name, made in vars(self).items() if name in DATELESS})
        return other

    # ---- shared inputs ---------------------------------------------------
    @cached_property
    def posts(self) -> DataFrame:
        """De-duplicated posts, written once per build and clustered by (site_id, id).

        Every section reads posts: each then takes the columns it needs, and joins on that key
        need no shuffle.
        """
        return clustered(self.t.posts, "site_id", "id")

    # ---- per-site frames -------------------------------------------------
    @cached_property
    def frame(self) -> DataFrame:
        """Per-site settings, gate, roles and URL parts: one row per site, broadcast when small."""
        return broadcast_if_small(cfg.site_frame(self.t.sites))

    @cached_property
    def listed(self) -> DataFrame:
        return self.frame.where("lists_entries")

    def switched(self, switch: str) -> DataFrame:
        return self.listed.where(F.col(switch))

    @cached_property
    def settings(self) -> DataFrame:
        return cfg.site_settings(self.t.sites)

    @cached_property
    def exclusions(self) -> DataFrame:
        return broadcast_if_small(cfg.exclusion_ids(self.settings))

    @cached_property
    def roles(self) -> DataFrame:
        return self.frame.select("site_id", "front_page_id", "blog_page_id")

    # ---- items -----------------------------------------------------------
    @cached_property
    def public(self) -> DataFrame:
        return eligibility.public_content(self.posts, self.t.post_types)

    @cached_property
    def eligible(self) -> DataFrame:
        """Items that a sitemap lists, with their cadence, written once per build: all that their sections read of them."""
        items = self.public.join(self.listed.select("site_id"), "site_id", "left_semi")
        items = eligibility.eligible_content(items, self.t.postmeta, self.exclusions, self.roles)
        return clustered(revisions.with_cadence(items, self.posts, self.as_of), "site_id", "id")

    @cached_property
    def cadence(self) -> DataFrame:
        return clustered(revisions.revision_cadence(self.public, self.posts, self.as_of), "site_id", "id")

    @cached_property
    def page_tree(self) -> DataFrame:
        return trees.page_tree(self.posts)

    @cached_property
    def category_tree(self) -> DataFrame:
        return trees.category_tree(self.t.term_taxonomy, self.t.terms)

    @cached_property
    def category_paths(self) -> DataFrame:
        return trees.category_paths(self.t.term_taxonomy, self.t.terms, self.category_tree)

    @cached_property
    def primary_categories(self) -> DataFrame:
        return terms.primary_categories(self.posts, self.t.term_relationships, self.t.term_taxonomy,
                                        self.category_paths, self.t.sites)

    @cached_property
    def url_authors(self) -> DataFrame:
        """Users of the sites whose URL template names the author."""
        sites = self.frame.where(F.col("permalink_structure").contains("%author%")).select("site_id")
        return broadcast_if_small(self.t.site_users.select("site_id", "id", "user_nicename").join(sites, "site_id", "left_semi"))

    @cached_property
    def content_urls(self) -> DataFrame:
        return urls.content_urls(self.public, self.frame, self.url_authors, self.page_tree,
                                 self.t.post_types, self.primary_categories)

    # ---- statistics ------------------------------------------------------
    @cached_property
    def daily_totals(self) -> DataFrame:
        """Posts per site, author and day: the stored table if one is given, else computed once per build."""
        return self.totals if self.totals is not None else cut_lineage(stats.daily_totals(self.posts))

    @cached_property
    def blog_stats(self) -> DataFrame:
        return stats.blog_stats(self.daily_totals, self.as_of)

    @cached_property
    def author_stats(self) -> DataFrame:
        return stats.author_stats(self.daily_totals, self.as_of)

    @cached_property
    def archive_stats(self) -> DataFrame:
        return stats.archive_stats(self.daily_totals, self.as_of)

    @cached_property
    def term_totals(self) -> DataFrame:
        """Posts per category and tag, computed once per build."""
        return cut_lineage(terms.term_totals(self.posts, self.t.term_relationships, self.t.term_taxonomy))

    @cached_property
    def term_stats(self) -> DataFrame:
        return terms.term_stats(self.term_totals, self.as_of)

    @cached_property
    def active_terms(self) -> DataFrame:
        return terms.active_terms(self.term_totals, self.t.terms, self.t.sites, self.category_tree)

    @cached_property
    def author_roster(self) -> DataFrame:
        return stats.author_roster(self.t.site_users, self.author_stats, self.frame)

    # ---- sections --------------------------------------------------------
    @cached_property
    def front_pages(self) -> DataFrame:
        """Last change of each site's static front page."""
        pages = self.roles.select("site_id", F.col("front_page_id").alias("id"))
        return cut_lineage(self.posts.select("site_id", "id", "post_modified").join(pages, ["site_id", "id"], "left_semi")
                           .select("site_id", F.col("id").alias("front_page_id"), day(F.col("post_modified")).alias("_front_mod")))

    def home_entries(self) -> DataFrame:
        rows = (self.listed.where(F.col("front_page_id") != 0)
                .join(self.front_pages, ["site_id", "front_page_id"], "left"))
        return _entry(rows, "home", F.lit("home"), F.concat(F.col("base"), F.lit("/")),
                      F.col("_front_mod"), F.lit("daily"), priority("0.8"))

    def blog_entries(self) -> DataFrame:
        pages = self.page_tree.select("site_id", F.col("id").alias("blog_page_id"),
                                      F.col("path").alias("_blog_path"))
        excluded = self.exclusions.select("site_id", F.col("post_id").alias("blog_page_id"),
                                          F.lit(True).alias("_excluded"))
        rows = (self.listed.join(self.blog_stats, "site_id")
                .join(pages, ["site_id", "blog_page_id"], "left")
                .join(excluded, ["site_id", "blog_page_id"], "left"))
        at_home = (F.col("blog_page_id") == 0) & (F.col("front_page_id") == 0)
        at_page = ((F.col("blog_page_id") != 0) & F.col("_excluded").isNull()
                   & F.col("_blog_path").isNotNull())
        rows = rows.where(at_home | at_page)
        loc = F.when(at_home, F.concat(F.col("base"), F.lit("/"))).otherwise(
            urls.listing_url(F.col("base"), F.col("_blog_path"), F.col("slash")))
        return _entry(rows, "blog", F.lit("blog"), loc, F.col("lastmod"),
                      frequency_label(F.col("interval_days")), priority("0.8"), content=at_page,
                      count=F.col("num_posts") + F.col("protected_posts"))

    def _with_urls(self, items: DataFrame, section: str) -> DataFrame:
        if section == "pages":
            return urls.page_urls(items, self.frame, self.page_tree)
        if section == "posts":
            return urls.post_urls(items, self.frame, self.url_authors, self.primary_categories)
        return urls.custom_urls(items, self.frame, self.t.post_types)

    def _items(self, items: DataFrame, section: str, prio: Column | None, **sort) -> DataFrame:
        rows = self._with_urls(items, section)
        return _entry(rows, section, F.col("id"), F.col("loc"), F.col("lastmod"), F.col("changefreq"),
                      prio if prio is not None else F.col("priority"), content=True,
                      **{k: F.col(v) for k, v in sort.items()})

    def page_items(self) -> DataFrame:
        return eligibility.with_priority(self.eligible, self.posts)

    def page_entries(self) -> DataFrame:
        return self._items(self.page_items(), "pages", None, a1="post_parent", a2="id")

    def post_items(self) -> DataFrame:
        return self.eligible.where(F.col("post_type") == "post")

    def post_entries(self) -> DataFrame:
        return self._items(self.post_items(), "posts", priority("0.6"), a1="post_parent", a2="id")

    def custom_items(self) -> DataFrame:
        allowed = self.switched("inc_custom_posts").select("site_id")
        return eligibility.with_type_order(self.eligible.join(allowed, "site_id", "left_semi"), self.t.post_types)

    def custom_post_entries(self) -> DataFrame:
        return self._items(self.custom_items(), "custom_types", priority("0.6"),
                           a1="type_order", a2="post_parent", b1="id")

    def _term_entries(self, taxonomy: str, switch: str, section: str, base_path: str) -> DataFrame:
        active = self.active_terms.where(F.col("taxonomy") == taxonomy)
        st = self.term_stats.where(F.col("taxonomy") == taxonomy).select(
            "site_id", "term_id", "num_posts", "lastmod", "interval_days")
        rows = (active.join(self.switched(switch).select("site_id", "base", "slash"), "site_id")
                .join(st, ["site_id", "term_id"], "left"))
        if taxonomy == "category":
            rows = rows.join(self.category_paths.select("site_id", "term_id", F.col("path").alias("_rel")),
                             ["site_id", "term_id"], "left")
        else:
            rows = rows.withColumn("_rel", F.col("slug"))
        rows = rows.withColumn("num_posts", F.coalesce(F.col("num_posts"), F.lit(0)).cast("bigint"))
        loc = urls.listing_url(F.col("base"), F.concat(F.lit(base_path + "/"), F.col("_rel")), F.col("slash"))
        return _entry(rows, section, F.col("term_id"), loc, F.col("lastmod"),
                      frequency_label(F.col("interval_days")), priority("0.2"),
                      s=F.col("slug"), b1=F.col("term_id"), count=F.col("num_posts"))

    def category_entries(self) -> DataFrame:
        return self._term_entries("category", "inc_categories", "categories", "category")

    def tag_entries(self) -> DataFrame:
        return self._term_entries("post_tag", "inc_tags", "tags", "tag")

    def author_entries(self) -> DataFrame:
        rows = self.author_roster.join(self.switched("inc_authors").select("site_id", "base", "slash"),
                                       "site_id")
        loc = urls.listing_url(F.col("base"), F.concat(F.lit("author/"), F.col("user_nicename")),
                               F.col("slash"))
        return _entry(rows, "authors", F.col("user_id"), loc, F.col("lastmod"),
                      frequency_label(F.col("interval_days")), priority("0.2"),
                      s=F.col("user_nicename"), b1=F.col("user_id"), count=F.col("num_posts"))

    def archive_entries(self) -> DataFrame:
        rows = self.archive_stats.join(self.switched("inc_archives").select("site_id", "base", "slash"),
                                       "site_id")
        section = F.concat(F.col("grain"), F.lit("s"))
        loc = urls.listing_url(F.col("base"), urls.archive_path(F.col("grain"), F.col("period_start")),
                               F.col("slash"))
        return _entry(rows, section, F.date_format("period_start", "yyyy-MM-dd"), loc, F.col("lastmod"),
                      frequency_label(F.col("interval_days")), priority("0.1"),
                      a1=F.unix_date(F.col("period_start")), count=F.col("num_posts"))

    @cached_property
    def listing_rows(self) -> DataFrame:
        """Page-1 rows of the blog, term, author and archive listings, materialised once.

        Both the listing entries and their extra pages read these rows.
        """
        parts = [self.blog_entries(), self.category_entries(), self.tag_entries(), self.author_entries(),
                 self.archive_entries()]
        out = parts[0].select(*INTERNAL_COLUMNS)
        for part in parts[1:]:
            out = out.unionByName(part.select(*INTERNAL_COLUMNS))
        return cut_lineage(out)

    def listings(self) -> DataFrame:
        """Every listing row (page 1) of the blog, term, author and archive sections."""
        return self.listing_rows.withColumnRenamed("item_key", "listing_key")

    def page_sizes(self) -> DataFrame:
        return urls.listing_page_sizes(self.listings(), self.frame, self.overrides)

    def paginated_entries(self) -> DataFrame:
        """Pages 2..N of each listing on sites with paging on."""
        listings = self.listings().join(self.listed.where(F.col("paged")).select("site_id", "slash"),
                                        "site_id")
        sized = urls.with_page_sizes(listings, self.frame, self.overrides)
        pages = F.ceil(F.col("_count") / F.col("page_size")).cast("int")
        extra = (sized.where((F.col("page_size") > 0) & (F.col("_count") > F.col("page_size")))
                 .withColumn("page_no", F.explode(F.sequence(F.lit(2), pages))))
        return extra.select(
            "site_id", "section", F.col("listing_key").alias("item_key"), "page_no",
            urls.paged_url(F.col("loc"), F.col("page_no"), F.col("slash")).alias("loc"),
            "lastmod", "changefreq",
            F.when(F.col("section") == "blog", priority("0.4")).otherwise(F.col("priority")).alias("priority"),
            *SORT_COLUMNS, F.lit(False).alias("_content"), "_count")

    def extra_entries(self, extra_links: DataFrame | None = None) -> DataFrame:
        """Links that other programs add: those of the table, then those of the caller's table function.

        ``extension`` is a Python table function (``pyspark.sql.functions.udtf``) over the rows of one
        listing site at a time, with columns site_id, base and home, which returns ``EXTENSION`` rows.
        """
        links = extra_links if extra_links is not None else self.t.extra_links
        if self.extension is not None:
            sites = self.listed.select("site_id", "base", "home").repartition("site_id")
            added = self.extension(sites.asTable().partitionBy("site_id"))
            links = links.select(*EXTENSION).unionByName(added.select(*EXTENSION))
        rows = links.join(self.listed.select("site_id"), "site_id", "left_semi")
        # Priorities of 10 or more and NaN cannot be written as one decimal; they become null.
        prio = F.round(F.col("priority").try_cast("decimal(30,10)"), 1).try_cast(PRIORITY_TYPE)
        return _entry(rows, "extras", F.col("loc"), F.col("loc"), F.col("lastmod"),
                      label_raw_frequency(F.col("changefreq")), prio, s=F.col("loc"))

    # ---- whole sitemap ---------------------------------------------------
    def internal_entries(self) -> DataFrame:
        parts = [self.home_entries(), self.listing_rows, self.page_entries(), self.post_entries(),
                 self.custom_post_entries(), self.paginated_entries(), self.extra_entries()]
        out = parts[0].select(*INTERNAL_COLUMNS)
        for part in parts[1:]:
            out = out.unionByName(part.select(*INTERNAL_COLUMNS))
        if self.rewrite is not None:
            out = out.withColumn("loc", F.when(F.col("_content") & (F.col("page_no") == 1),
                                               self.rewrite(F.col("loc"))).otherwise(F.col("loc")))
        return out

    def sitemap_entries(self) -> DataFrame:
        return self.internal_entries().select(*ENTRY_COLUMNS)
