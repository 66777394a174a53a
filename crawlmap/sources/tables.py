"""Declared schemas of the content tables and their typed, de-duplicated loaders.

Every table carries ``site_id``; post, user, term and meta ids are unique only
within a site, so every join and grouping in the library includes it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, S, B, I = T.LongType(), T.StringType(), T.BooleanType(), T.IntegerType()
TS, NTZ, D, DBL = T.TimestampType(), T.TimestampNTZType(), T.DateType(), T.DoubleType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "sites": _schema(
        ("site_id", L), ("home", S), ("blog_public", B), ("show_on_front", S), ("page_on_front", L),
        ("page_for_posts", L), ("posts_per_page", I), ("permalink_structure", S), ("paged", B),
        ("subdomain_install", B), ("main_cat_id", L), ("options_json", S), ("debug", B),
        ("ping_enabled", B), ("registered", NTZ)),
    "posts": _schema(
        ("site_id", L), ("id", L), ("post_author", L), ("post_name", S), ("post_type", S),
        ("post_status", S), ("post_password", S), ("post_parent", L), ("post_date", NTZ),
        ("post_modified", NTZ)),
    "postmeta": _schema(
        ("site_id", L), ("meta_id", L), ("post_id", L), ("meta_key", S), ("meta_value", S)),
    "terms": _schema(("site_id", L), ("term_id", L), ("name", S), ("slug", S)),
    "term_taxonomy": _schema(
        ("site_id", L), ("term_taxonomy_id", L), ("term_id", L), ("taxonomy", S), ("parent", L)),
    "term_relationships": _schema(
        ("site_id", L), ("object_id", L), ("term_taxonomy_id", L), ("term_order", I)),
    "site_users": _schema(
        ("site_id", L), ("id", L), ("user_nicename", S), ("display_name", S),
        ("user_registered", NTZ), ("is_author", B)),
    "post_types": _schema(
        ("site_id", L), ("post_type", S), ("is_public", B), ("is_builtin", B), ("type_order", I),
        ("rewrite_slug", S)),
    "save_events": _schema(
        ("event_id", L), ("site_id", L), ("ts", TS), ("post_id", L), ("is_revision", B),
        ("can_edit", B), ("post_status", S), ("post_password", S)),
    "site_changes": _schema(("change_id", L), ("site_id", L), ("ts", TS), ("cause", S)),
    "published_files": _schema(
        ("publish_id", L), ("site_id", L), ("published_at", TS), ("path", S), ("has_gzip", B),
        ("succeeded", B)),
    "extra_links": _schema(
        ("site_id", L), ("loc", S), ("lastmod", D), ("changefreq", S), ("priority", DBL),
        ("added_by", S)),
}

# The key that identifies copies of one row, per table (rows equal on it are repeats).
ROW_KEYS: dict[str, list[str]] = {
    "posts": ["site_id", "id"],
    "postmeta": ["site_id", "meta_id"],
    "terms": ["site_id", "term_id"],
    "term_taxonomy": ["site_id", "term_taxonomy_id"],
    "term_relationships": ["site_id", "object_id", "term_taxonomy_id"],
    "site_users": ["site_id", "id"],
    "post_types": ["site_id", "post_type"],
    "sites": ["site_id"],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def schema_drift(spark: SparkSession, root: str, name: str) -> list[str]:
    """Differences between a stored table's schema and the declared one."""
    stored = {f.name: f.dataType for f in spark.read.parquet(table_path(root, name)).schema.fields}
    problems = []
    for field in SCHEMAS[name].fields:
        if field.name not in stored:
            problems.append(f"{name}.{field.name}: missing")
        elif stored[field.name] != field.dataType:
            problems.append(f"{name}.{field.name}: {stored[field.name].simpleString()} "
                            f"!= {field.dataType.simpleString()}")
    return problems


class ContentTables:
    """The bundle of raw input tables under one folder, read lazily.

    Properties named after a table return it typed and with repeated rows
    collapsed (repeats are copies of one row, see ``ROW_KEYS``).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def _unique(self, name: str) -> DataFrame:
        return self.raw(name).dropDuplicates(ROW_KEYS[name])

    @cached_property
    def posts(self) -> DataFrame:
        return content_scan(self.raw("posts"))

    @cached_property
    def postmeta(self) -> DataFrame:
        # Only the presence of a (post, key) pair matters downstream.
        return self.raw("postmeta").select("site_id", "post_id", "meta_key")

    @cached_property
    def terms(self) -> DataFrame:
        return self._unique("terms")

    @cached_property
    def term_taxonomy(self) -> DataFrame:
        return self._unique("term_taxonomy")

    @cached_property
    def term_relationships(self) -> DataFrame:
        return self.raw("term_relationships").select("site_id", "object_id", "term_taxonomy_id")

    @cached_property
    def site_users(self) -> DataFrame:
        return self._unique("site_users")

    @cached_property
    def post_types(self) -> DataFrame:
        return self._unique("post_types")

    @cached_property
    def sites(self) -> DataFrame:
        return self._unique("sites")

    @cached_property
    def save_events(self) -> DataFrame:
        return self.raw("save_events")

    @cached_property
    def site_changes(self) -> DataFrame:
        return self.raw("site_changes")

    @cached_property
    def published_files(self) -> DataFrame:
        return self.raw("published_files")

    @cached_property
    def extra_links(self) -> DataFrame:
        return self.raw("extra_links")


def content_scan(posts: DataFrame) -> DataFrame:
    """Posts with the columns URL work needs: typed, repeats removed, null password read as ''.

    Dates stay zone-less (TIMESTAMP_NTZ) so a post's calendar day never depends
    on the session time zone.  Text is kept as stored.
    """
    # Dealt out by key first, the rows are sorted once to find repeats instead of before and after the shuffle.
    return (posts
            .select("site_id", "id", "post_author", "post_name", "post_type", "post_status",
                    F.coalesce(F.col("post_password"), F.lit("")).alias("post_password"),
                    "post_parent",
                    F.col("post_date").cast(NTZ).alias("post_date"),
                    F.col("post_modified").cast(NTZ).alias("post_modified"))
            .repartition("site_id", "id").dropDuplicates(["site_id", "id"]))


class SiteSubset(ContentTables):
    """The same tables restricted to the sites listed in ``site_ids`` (a site_id column).

    The restriction is a left-semi join on ``site_id`` applied at the scan,
    so every downstream plan only touches the chosen sites' rows.
    """

    def __init__(self, spark: SparkSession, root: str, site_ids: DataFrame):
        from crawlmap.session import broadcast_if_small
        super().__init__(spark, root)
        self.site_ids = broadcast_if_small(site_ids.select("site_id").distinct())

    def raw(self, name: str) -> DataFrame:
        return super().raw(name).join(self.site_ids, "site_id", "left_semi")
