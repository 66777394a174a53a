"""Per-site settings: stored plugin options resolved against defaults, gates and roles.

Settings are a table, not Python arguments, so one plan serves thousands of
sites with different options.  Nothing here collects to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlmap.functions.text import base_url, home_host, trailing_slash

SETTINGS_VERSION = "3.0"

# Default values of the stored option keys.
BOOLEAN_DEFAULTS = {
    "inc_authors": True,
    "inc_categories": True,
    "inc_tags": True,
    "inc_archives": True,
    "inc_custom_posts": True,
    "empty_author": False,
    "mobile_sitemap": False,
}
EXCLUDE_DEFAULT = ""

NUMERIC_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _options(options_json):
    """The stored options as a VARIANT object, or null when unusable."""
    parsed = F.try_parse_json(options_json)
    is_object = F.schema_of_variant(parsed).startswith("OBJECT")
    return F.when(is_object, parsed)


def _stored_boolean(options, key: str):
    """A boolean option: JSON true/false or the numbers 1/0; anything else is absent."""
    path = f"$.{key}"
    kind = F.schema_of_variant(F.try_variant_get(options, path, "variant"))
    number = F.try_variant_get(options, path, "double")
    is_number = kind.isin(*NUMERIC_VARIANT_TYPES) | kind.startswith("DECIMAL")
    return (F.when(kind == "BOOLEAN", F.try_variant_get(options, path, "boolean"))
            .when(is_number & (number == 1), F.lit(True))
            .when(is_number & (number == 0), F.lit(False)))


def site_settings(sites: DataFrame) -> DataFrame:
    """Resolve each site's stored options: present keys win, missing keys take defaults.

    Null, empty, malformed or non-object options take all defaults.  The
    version is always stamped as the current one.
    """
    opts = _options(F.col("options_json"))
    cols = [F.col("site_id")]
    for key, default in BOOLEAN_DEFAULTS.items():
        cols.append(F.coalesce(_stored_boolean(opts, key), F.lit(default)).alias(key))
    cols.append(F.coalesce(F.try_variant_get(opts, "$.exclude_pages", "string"),
                           F.lit(EXCLUDE_DEFAULT)).alias("exclude_pages"))
    cols.append(F.lit(SETTINGS_VERSION).alias("version"))
    cols.append(F.coalesce(F.col("debug"), F.lit(False)).alias("debug"))
    cols.append(F.coalesce(F.col("ping_enabled"), F.lit(False)).alias("ping_enabled"))
    return sites.select(*cols)


def normalize_site_settings(sites: DataFrame) -> DataFrame:
    """Resolved settings plus ``invalidated``: options had no usable version key."""
    opts = _options(F.col("options_json"))
    unversioned = opts.isNull() | F.try_variant_get(opts, "$.version", "variant").isNull()
    flags = sites.select("site_id", unversioned.alias("invalidated"))
    return site_settings(sites).drop("debug", "ping_enabled").join(flags, "site_id")


def exclusion_ids(settings: DataFrame) -> DataFrame:
    """Turn each site's free-text exclusion list into distinct (site_id, post_id) rows.

    Everything but ASCII digits and commas is removed first, so '2 1' is 21
    and '-7' is 7; empty items and numbers beyond 64 bits are dropped.
    """
    digits = F.regexp_replace(F.col("exclude_pages"), "[^0-9,]", "")
    items = F.filter(F.split(digits, ","), lambda item: item != "")
    return (settings
            .select("site_id", F.explode(items).alias("item"))
            .select("site_id", F.col("item").try_cast("bigint").alias("post_id"))
            .where(F.col("post_id").isNotNull())
            .distinct())


def site_gate(sites: DataFrame) -> DataFrame:
    """Per site: ``active`` (has a URL template) and ``lists_entries`` (active and public or debug)."""
    active = F.coalesce(F.col("permalink_structure") != "", F.lit(False))
    public = F.coalesce(F.col("blog_public"), F.lit(False)) | F.coalesce(F.col("debug"), F.lit(False))
    return sites.select("site_id", active.alias("active"), (active & public).alias("lists_entries"))


def front_page_roles(sites: DataFrame) -> DataFrame:
    """Static front page and blog page ids when the site shows a page on front, else 0."""
    static = F.coalesce(F.col("show_on_front") == "page", F.lit(False))
    return sites.select(
        "site_id",
        F.when(static, F.coalesce(F.col("page_on_front"), F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("front_page_id"),
        F.when(static, F.coalesce(F.col("page_for_posts"), F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("blog_page_id"))


SECTION_SWITCHES = {
    "home": None, "blog": None, "pages": None, "posts": None,
    "custom_types": "inc_custom_posts", "categories": "inc_categories", "tags": "inc_tags",
    "authors": "inc_authors", "archives": "inc_archives",
}
SECTION_ORDER = {name: rank for rank, name in enumerate(SECTION_SWITCHES, start=1)}


def enabled_sections(sites: DataFrame, settings: DataFrame) -> DataFrame:
    """One (site_id, section, rank) row per section a listing site emits."""
    listed = site_gate(sites).where("lists_entries").select("site_id")
    entries = [F.struct(F.lit(name).alias("section"),
                        (F.lit(True) if switch is None else F.col(switch)).alias("on"),
                        F.lit(SECTION_ORDER[name]).alias("rank"))
               for name, switch in SECTION_SWITCHES.items()]
    return (settings.join(listed, "site_id", "left_semi")
            .select("site_id", F.explode(F.array(*entries)).alias("s"))
            .where("s.on")
            .select("site_id", "s.section", "s.rank"))


def site_frame(sites: DataFrame) -> DataFrame:
    """One wide row per site: raw columns, resolved settings, gate and roles, URL parts.

    Every entry generator joins to this small per-site table.
    """
    settings = site_settings(sites)
    return (sites.select("site_id", "home", "blog_public", "posts_per_page", "permalink_structure",
                         "paged", "subdomain_install", "main_cat_id")
            .join(settings, "site_id")
            .join(site_gate(sites), "site_id")
            .join(front_page_roles(sites), "site_id")
            .withColumn("base", base_url(F.col("home")))
            .withColumn("slash", trailing_slash(F.col("permalink_structure")))
            .withColumn("host", home_host(F.col("home"))))


def output_paths(sites: DataFrame) -> DataFrame:
    """Each active site's output folder, rejecting unsafe or colliding folders.

    Scheme and host are lower-cased; the folder is ``sitemaps[/host][/path]``.
    Reasons: ``bad_host`` (empty host or one containing '/'), ``dotdot`` (a
    '..' path segment), ``shared`` (another otherwise valid site has the same
    folder; all of them are rejected).
    """
    url = r"^([A-Za-z][A-Za-z0-9+.-]*)://([^/]*)(.*)$"
    home = F.regexp_replace(F.col("home"), r"/$", "")
    has_scheme = home.rlike(url)
    host = F.when(has_scheme, F.lower(F.regexp_extract(home, url, 2))).otherwise(F.lit(""))
    path = F.when(has_scheme, F.regexp_replace(F.regexp_extract(home, url, 3), r"/+$", "")) \
        .otherwise(F.lit(""))
    folder = F.concat(F.lit("sitemaps"),
                      F.when(F.coalesce(F.col("subdomain_install"), F.lit(False)),
                             F.concat(F.lit("/"), host)).otherwise(F.lit("")),
                      path)
    first = (sites.join(site_gate(sites).where("active").select("site_id"), "site_id", "left_semi")
             .select("site_id", folder.alias("folder"), host.alias("_host"), path.alias("_path"))
             .withColumn("reason",
                         F.when((F.col("_host") == "") | F.col("_host").contains("/"), F.lit("bad_host"))
                         .when(F.array_contains(F.split(F.col("_path"), "/"), ".."), F.lit("dotdot"))))
    shared = (first.where(F.col("reason").isNull())
              .groupBy("folder").agg(F.count("*").alias("_users"))
              .where("_users > 1"))
    return (first.join(shared, "folder", "left")
            .select("site_id", "folder",
                    F.coalesce(F.col("reason"),
                               F.when(F.col("_users").isNotNull(), F.lit("shared"))).alias("reason"))
            .select("site_id", "folder", F.col("reason").isNull().alias("ok"), "reason"))
