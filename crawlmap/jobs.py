"""Named jobs: one ``(spark, tables_dir)`` function per query of the library.

Each job reads the content tables under ``tables_dir`` (one Parquet file per
table, see ``crawlmap.sources.tables.SCHEMAS``) and returns a DataFrame.  Jobs
with parameters take them as keyword arguments with the documented defaults
(``as_of`` is the date that stands for "now" in every cadence).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlmap import DEFAULT_AS_OF
from crawlmap.operators import eligibility, revisions, stats, terms, trees
from crawlmap.plans.entries import SitemapBuild, https_rewrite
from crawlmap.sources import settings as cfg
from crawlmap.sources.tables import ContentTables


def tables(spark: SparkSession, tables_dir: str) -> ContentTables:
    return ContentTables(spark, tables_dir)


def build(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, **kw) -> SitemapBuild:
    return SitemapBuild(tables(spark, tables_dir), as_of, **kw)


# ---- sources and settings ------------------------------------------------
def content_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables(spark, tables_dir).posts


def site_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cfg.site_settings(tables(spark, tables_dir).sites)


def exclusion_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cfg.exclusion_ids(cfg.site_settings(tables(spark, tables_dir).sites))


def site_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cfg.site_gate(tables(spark, tables_dir).sites)


def front_page_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cfg.front_page_roles(tables(spark, tables_dir).sites)


def enabled_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    sites = tables(spark, tables_dir).sites
    return cfg.enabled_sections(sites, cfg.site_settings(sites))


def output_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cfg.output_paths(tables(spark, tables_dir).sites)


# ---- eligibility ---------------------------------------------------------
def public_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return eligibility.public_content(t.posts, t.post_types)


def drop_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    public = eligibility.public_content(t.posts, t.post_types)
    return eligibility.drop_redirects(public, t.postmeta).select("site_id", "id", "post_type")


def drop_hidden(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    public = eligibility.public_content(t.posts, t.post_types)
    return eligibility.drop_hidden(public, t.postmeta).select("site_id", "id", "post_type")


def drop_excluded(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = build(spark, tables_dir)
    return eligibility.drop_excluded(b.public, b.exclusions, b.roles).select("site_id", "id", "post_type")


def custom_type_content(spark: SparkSession, tables_dir: str, exclude_types: tuple[str, ...] = ()) -> DataFrame:
    t = tables(spark, tables_dir)
    return eligibility.custom_type_content(t.posts, t.post_types, exclude_types)


def page_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eligibility.page_children(tables(spark, tables_dir).posts)


def page_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = build(spark, tables_dir)
    return eligibility.page_priority(b.public, b.posts)


# ---- revisions and trees -------------------------------------------------
def recent_revisions(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return revisions.recent_revisions(tables(spark, tables_dir).posts, as_of)


def revision_cadence(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return build(spark, tables_dir, as_of).cadence


def page_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trees.page_paths(tables(spark, tables_dir).posts)


def page_tree_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trees.page_tree_cycles(tables(spark, tables_dir).posts)


def category_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return trees.category_paths(t.term_taxonomy, t.terms)


def primary_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = build(spark, tables_dir)
    return terms.primary_categories(b.posts, b.t.term_relationships, b.t.term_taxonomy, b.category_paths)


# ---- terms and statistics ------------------------------------------------
def term_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return terms.term_membership(t.posts, t.term_relationships, t.term_taxonomy)


def active_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build(spark, tables_dir).active_terms


def term_stats(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return build(spark, tables_dir, as_of).term_stats


def blog_stats(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return stats.blog_stats(stats.daily_totals(tables(spark, tables_dir).posts), as_of)


def author_stats(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return stats.author_stats(stats.daily_totals(tables(spark, tables_dir).posts), as_of)


def archive_stats(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return stats.archive_stats(stats.daily_totals(tables(spark, tables_dir).posts), as_of)


def author_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build(spark, tables_dir).author_roster.select("site_id", "user_id", "user_nicename", "num_posts")


# ---- URLs ----------------------------------------------------------------
def content_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build(spark, tables_dir).content_urls


def listing_page_sizes(spark: SparkSession, tables_dir: str, overrides: DataFrame | None = None,
                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return build(spark, tables_dir, as_of, page_size_overrides=overrides).page_sizes()


def listing_urls(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    b = build(spark, tables_dir, as_of)
    first = b.listings().select("site_id", "section", "listing_key", "page_no", "loc")
    extra = b.paginated_entries().select("site_id", "section", F.col("item_key").alias("listing_key"),
                                         "page_no", "loc")
    return first.unionByName(extra)


# ---- entries -------------------------------------------------------------
def home_entries(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return build(spark, tables_dir, as_of).home_entries().select(
        "site_id", "loc", "lastmod", "changefreq", "priority")


def blog_entries(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return build(spark, tables_dir, as_of).blog_entries().select(
        "site_id", "loc", "lastmod", "changefreq", "priority")


def page_entries(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return build(spark, tables_dir, as_of).page_entries().select(
        "site_id", F.col("item_key").cast("bigint").alias("id"), F.col("_a1").alias("sort_parent"),
        "loc", "lastmod", "changefreq", "priority")


def post_entries(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return build(spark, tables_dir, as_of).post_entries().select(
        "site_id", F.col("item_key").cast("bigint").alias("id"), "loc", "lastmod", "changefreq", "priority")


def custom_post_entries(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    b = build(spark, tables_dir, as_of)
    types = b.custom_items().select("site_id", F.col("id").cast("string").alias("item_key"), "post_type")
    return (b.custom_post_entries().join(types, ["site_id", "item_key"])
            .select("site_id", F.col("item_key").cast("bigint").alias("id"), "post_type",
                    F.col("_a1").cast("int").alias("type_order"), "loc", "lastmod", "changefreq", "priority"))


def _listing_cols(df: DataFrame, key: str) -> DataFrame:
    return df.select("site_id", F.col("item_key").cast("bigint").alias(key),
                     F.col("_count").alias("num_posts"), "loc", "lastmod", "changefreq", "priority")


def category_entries(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _listing_cols(build(spark, tables_dir, as_of).category_entries(), "term_id")


def tag_entries(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _listing_cols(build(spark, tables_dir, as_of).tag_entries(), "term_id")


def author_entries(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _listing_cols(build(spark, tables_dir, as_of).author_entries(), "user_id")


def archive_entries(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return build(spark, tables_dir, as_of).archive_entries().select(
        "site_id", F.regexp_replace("section", "s$", "").alias("grain"),
        F.col("item_key").cast("date").alias("period_start"), F.col("_count").alias("num_posts"),
        "loc", "lastmod", "changefreq", "priority")


def paginated_entries(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return build(spark, tables_dir, as_of).paginated_entries().select(
        "site_id", "section", F.col("item_key").alias("listing_key"), "page_no", "loc", "lastmod",
        "changefreq", "priority")


def extra_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build(spark, tables_dir).extra_entries().select(
        "site_id", "loc", "lastmod", "changefreq", "priority")


def change_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    from crawlmap.functions.frequency import label_raw_frequency
    links = tables(spark, tables_dir).extra_links
    return links.select("site_id", "loc", F.col("changefreq").alias("raw"),
                        label_raw_frequency(F.col("changefreq")).alias("changefreq"))


def sitemap_entries(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, page_sizes: DataFrame | None = None,
                    extension: Callable | None = None) -> DataFrame:
    """Every entry of every listing site; ``page_sizes`` overrides listing page sizes, ``extension`` adds links."""
    return build(spark, tables_dir, as_of, page_size_overrides=page_sizes, extension=extension).sitemap_entries()


def rewrite_urls(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, rewrite=https_rewrite) -> DataFrame:
    return build(spark, tables_dir, as_of, rewrite=rewrite).sitemap_entries().select(
        "site_id", "section", "item_key", "page_no", "loc")


# ---- ordering, rendering and files ---------------------------------------
DEFAULT_NOW = "2026-07-01T00:00:00Z"


def ordered_entries(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    from crawlmap.plans.render import ordered_entries as order
    return order(build(spark, tables_dir, as_of).internal_entries())


def render_standard(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    from crawlmap.plans.render import render_standard as render
    b = build(spark, tables_dir, as_of)
    return render(ordered_entries(spark, tables_dir, as_of), b.settings)


def render_mobile(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    from crawlmap.plans.render import render_mobile as render
    b = build(spark, tables_dir, as_of)
    return render(ordered_entries(spark, tables_dir, as_of), b.settings)


def sitemap_shards(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                   shard_size: int = 50_000) -> DataFrame:
    from crawlmap.plans.render import sitemap_shards as shards
    return shards(ordered_entries(spark, tables_dir, as_of), shard_size)


def sitemap_documents(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                      shard_size: int = 50_000) -> DataFrame:
    from crawlmap.plans import sitemaps
    from crawlmap.plans.render import ordered_entries as order
    from crawlmap.plans.render import sitemap_documents as docs
    b = build(spark, tables_dir, as_of)
    return docs(order(b.internal_entries()), sitemaps.site_rows(b).where("active"), shard_size)


def _root(spark: SparkSession, root: str | None) -> str:
    from crawlmap.session import output_root
    return root or output_root(spark)


def publish_sitemaps(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                     root: str | None = None, stylesheet: str | None = None) -> DataFrame:
    from crawlmap.plans import sitemaps
    return sitemaps.publish_sitemaps(build(spark, tables_dir, as_of), _root(spark, root), stylesheet)


def build_sitemaps(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                   root: str | None = None) -> DataFrame:
    """Validate and quarantine the inputs, then publish every active site's sitemap."""
    from crawlmap.plans import sitemaps
    from crawlmap.sources.load import load_content_tables as load
    out = _root(spark, root)
    load(spark, tables_dir, f"{out.rstrip('/')}/_inputs").collect()
    return sitemaps.build_sitemaps(build(spark, tables_dir, as_of), out)


def sitemap_report(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                   root: str | None = None) -> DataFrame:
    """Publish the sitemaps into a fresh folder, then read every plain file back."""
    from crawlmap.session import scratch_path
    from crawlmap.sources.report import sitemap_report as report
    out = root or scratch_path(spark, "report")
    publish_sitemaps(spark, tables_dir, as_of, out)
    return report(spark, out, "sitemap.xml")


def load_content_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    from crawlmap.session import scratch_path
    from crawlmap.sources.load import load_content_tables as load
    return load(spark, tables_dir, out_dir or scratch_path(spark, "loaded"))


def normalize_site_settings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Resolve the stored options, write the settings table back, and return it."""
    from crawlmap.session import scratch_path
    out = out_dir or scratch_path(spark, "settings")
    cfg.normalize_site_settings(tables(spark, tables_dir).sites).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ---- publications, robots and pings --------------------------------------
def manifest_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    from crawlmap.plans.publish import manifest_upsert as upsert
    from crawlmap.session import scratch_path
    out = out_dir or scratch_path(spark, "manifest")
    upsert(tables(spark, tables_dir).published_files).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def robots_directives(spark: SparkSession, tables_dir: str) -> DataFrame:
    from crawlmap.plans.publish import manifest_upsert as upsert
    from crawlmap.plans.publish import robots_directives as robots
    b = build(spark, tables_dir)
    return robots(b.frame, upsert(b.t.published_files))


def orphan_sitemaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published sitemap paths that no active site owns any more."""
    from crawlmap.plans.publish import orphan_sitemaps as orphans
    from crawlmap.plans.sitemaps import fallback_folders
    t = tables(spark, tables_dir)
    return orphans(t.published_files, cfg.site_gate(t.sites).where("active"), fallback_folders(t.sites))


def rebuild_schedule(spark: SparkSession, tables_dir: str, delay_seconds: int = 600) -> DataFrame:
    from crawlmap.streaming.saves import rebuild_schedule as schedule
    return schedule(tables(spark, tables_dir).save_events, delay_seconds)


def notification_outbox(spark: SparkSession, tables_dir: str, services=None) -> DataFrame:
    from crawlmap.plans.publish import DEFAULT_PING_SERVICES, manifest_upsert as upsert
    from crawlmap.plans.publish import notification_outbox as outbox
    b = build(spark, tables_dir)
    schedule = rebuild_schedule(spark, tables_dir)
    return outbox(schedule, b.frame, upsert(b.t.published_files), services or DEFAULT_PING_SERVICES)


# ---- saves and staleness -------------------------------------------------
def relevant_saves(spark: SparkSession, tables_dir: str) -> DataFrame:
    from crawlmap.streaming.saves import relevant_saves as keep
    return keep(tables(spark, tables_dir).save_events)


def late_saves(spark: SparkSession, tables_dir: str, lateness_seconds: int = 3600) -> DataFrame:
    from crawlmap.streaming.saves import late_saves as late
    return late(tables(spark, tables_dir).save_events, lateness_seconds)


def invalidation_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    from crawlmap.streaming.saves import invalidation_log as log, relevant_saves as keep
    t = tables(spark, tables_dir)
    return log(keep(t.save_events), t.site_changes)


def stale_sites(spark: SparkSession, tables_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    from crawlmap.plans.publish import manifest_upsert as upsert
    from crawlmap.streaming import saves as sv
    t = tables(spark, tables_dir)
    cutoff = F.lit(now).cast("timestamp")
    current = upsert(t.published_files.where(F.col("published_at") <= cutoff))
    log = sv.invalidation_log(sv.relevant_saves(t.save_events), t.site_changes)
    return sv.stale_sites(cfg.site_gate(t.sites), log, current, now)


def rebuild_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    from crawlmap.streaming.saves import rebuild_load as load
    return load(rebuild_schedule(spark, tables_dir))


def refresh_sitemaps(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, now: str = DEFAULT_NOW,
                     root: str | None = None) -> DataFrame:
    from crawlmap.streaming.refresh import refresh_sitemaps as refresh
    return refresh(spark, tables_dir, as_of, now, _root(spark, root))


def _stream_source(spark: SparkSession, tables_dir: str, source_dir: str | None) -> str:
    """The folder the save stream reads: the given one, or the save_events table's file."""
    from crawlmap.sources.tables import table_path
    return source_dir or table_path(tables_dir, "save_events")


def rebuild_schedule_stream(spark: SparkSession, tables_dir: str, source_dir: str | None = None,
                            work_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    from crawlmap.session import scratch_path
    from crawlmap.streaming.throttle import run_throttle
    return run_throttle(spark, _stream_source(spark, tables_dir, source_dir),
                        work_dir or scratch_path(spark, "throttle"), files_per_batch=files_per_batch)


def refresh_sitemaps_stream(spark: SparkSession, tables_dir: str, source_dir: str | None = None,
                            work_dir: str | None = None, as_of: str = DEFAULT_AS_OF,
                            root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    from crawlmap.session import scratch_path
    from crawlmap.streaming.refresh import refresh_stream
    return refresh_stream(spark, tables_dir, _stream_source(spark, tables_dir, source_dir),
                          work_dir or scratch_path(spark, "refresh"), _root(spark, root), as_of,
                          files_per_batch=files_per_batch)


# ---- monitoring ----------------------------------------------------------
def section_frequency_summary(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    from crawlmap.plans.monitoring import section_frequency_summary as summary
    return summary(sitemap_entries(spark, tables_dir, as_of))


def duplicate_locations(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    from crawlmap.plans.monitoring import duplicate_locations as dups
    return dups(sitemap_entries(spark, tables_dir, as_of))


def invalid_locations(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    from crawlmap.plans.monitoring import invalid_locations as invalid
    return invalid(ordered_entries(spark, tables_dir, as_of), tables(spark, tables_dir).sites)


def sitemap_changes(spark: SparkSession, tables_dir: str, as_of_old: str = "2026-06-01",
                    as_of_new: str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Compare published files with a fresh build: those under ``root``, or without it new ones of ``as_of_old``."""
    from crawlmap.plans import sitemaps
    from crawlmap.plans.monitoring import sitemap_changes as changes
    from crawlmap.plans.publish import current_manifest
    from crawlmap.plans.render import ordered_entries as order
    from crawlmap.session import scratch_path
    from crawlmap.sources.report import published_entries
    old = build(spark, tables_dir, as_of_old)
    if root is None:
        root = scratch_path(spark, "published")
        sitemaps.build_sitemaps(old, root)
    new = old.at(as_of_new)
    return changes(published_entries(spark, root, current_manifest(spark, root)), order(new.internal_entries()), new.frame)


def unused_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    from crawlmap.plans.monitoring import unused_exclusions as unused
    t = tables(spark, tables_dir)
    return unused(cfg.exclusion_ids(cfg.site_settings(t.sites)), t.posts)


def entry_count_estimate(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    from crawlmap.plans.monitoring import entry_count_estimate as estimate
    return estimate(sitemap_entries(spark, tables_dir, as_of))


def cadence_quantiles(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    from crawlmap.plans.monitoring import cadence_quantiles as quantiles
    b = build(spark, tables_dir, as_of)
    return quantiles(b.cadence, b.public)


# ---- service reports -----------------------------------------------------
def stale_site_report(spark: SparkSession, tables_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    from crawlmap.plans import service_reports
    return service_reports.stale_site_report(stale_sites(spark, tables_dir, now), invalidation_log(spark, tables_dir), now)


def refresh_lag(spark: SparkSession, tables_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    from crawlmap.plans import service_reports
    t = tables(spark, tables_dir)
    return service_reports.refresh_lag(cfg.site_gate(t.sites), invalidation_log(spark, tables_dir), t.published_files, now)


def omission_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    from crawlmap.plans import service_reports
    return service_reports.omission_reasons(build(spark, tables_dir))


def frequency_backtest(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    from crawlmap.plans import service_reports
    t = tables(spark, tables_dir)
    return service_reports.frequency_backtest(t.posts, t.post_types, as_of)


def sitemap_index_entries(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                          shard_size: int = 50_000) -> DataFrame:
    from crawlmap.plans import service_reports
    return service_reports.sitemap_index_entries(ordered_entries(spark, tables_dir, as_of), tables(spark, tables_dir).sites, shard_size)


def recrawl_list(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, now: str = DEFAULT_NOW) -> DataFrame:
    """Sitemap URLs that edits have touched since each site's last publication."""
    from crawlmap.plans import service_reports
    from crawlmap.plans.publish import manifest_upsert as upsert
    b = build(spark, tables_dir, as_of)
    current = upsert(b.t.published_files.where(F.col("published_at") <= F.lit(now).cast("timestamp")))
    return service_reports.recrawl_list(b, relevant_saves(spark, tables_dir), current, now)
