"""Document order, XML rendering and sharded sitemap documents.

Rendering is column expressions only: each entry becomes one ``<url>`` block
string, so whole-stage codegen covers it.  A NULL value drops its element
because ``concat`` with a NULL is NULL and ``concat_ws`` skips it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlmap.functions.text import xml_escape
from crawlmap.operators.sequence import number_rows
from crawlmap.session import broadcast_if_small, stored

SITEMAP_NS = "http://www.sitemaps.org/schemas/sitemap/0.9"
MOBILE_NS = "http://www.google.com/schemas/sitemap-mobile/1.0"
GENERATOR = "crawlmap 3.0"
SHARD_SIZE = 50_000
FOOTER_LINE = 2**62


def ordered_entries(internal: DataFrame) -> DataFrame:
    """Number each site's entries 1, 2, ... in document order (distributed, see ``number_rows``).

    Extra links with one URL are ordered by their values, so repeated builds agree.
    """
    order = ["_rank", "_a1", "_a2", "_s", "_b1", "page_no"]
    values = ["lastmod", "changefreq", "priority"]
    columns = ["site_id", "section", "loc", *values]
    # Spark reads its input twice to sort it across partitions: once to find their borders.
    numbered = number_rows(stored(internal.select(*columns, *order)), ["site_id"], order + values, keep=columns)
    return numbered.select("site_id", "seq", "section", "loc", "lastmod", "changefreq", "priority")


def _element(name: str, value):
    return F.concat(F.lit(f"\t<{name}>"), value, F.lit(f"</{name}>"))


def standard_block():
    return F.concat_ws("\n", F.lit("<url>"),
                       _element("loc", xml_escape(F.col("loc"))),
                       _element("lastmod", F.date_format("lastmod", "yyyy-MM-dd")),
                       _element("changefreq", xml_escape(F.col("changefreq"))),
                       _element("priority", F.col("priority").cast("string")),
                       F.lit("</url>"))


def mobile_block():
    return F.concat_ws("\n", F.lit("<url>"),
                       _element("loc", xml_escape(F.col("loc"))),
                       _element("lastmod", F.coalesce(F.date_format("lastmod", "yyyy-MM-dd"), F.lit(""))),
                       F.lit("\t<mobile:mobile/>"),
                       F.lit("</url>"))


def render_blocks(ordered: DataFrame, settings: DataFrame) -> DataFrame:
    """(site_id, seq, block, is_mobile) for every ordered entry, in each site's format."""
    flags = settings.select("site_id", "mobile_sitemap")
    return (ordered.join(flags, "site_id")
            .select("site_id", "seq",
                    F.when(F.col("mobile_sitemap"), mobile_block()).otherwise(standard_block()).alias("block"),
                    F.col("mobile_sitemap").alias("is_mobile")))


def render_standard(ordered: DataFrame, settings: DataFrame) -> DataFrame:
    return render_blocks(ordered, settings).where(~F.col("is_mobile")).select("site_id", "seq", "block")


def render_mobile(ordered: DataFrame, settings: DataFrame) -> DataFrame:
    return render_blocks(ordered, settings).where("is_mobile").select("site_id", "seq", "block")


def sitemap_shards(ordered: DataFrame, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Protocol-sized shards of each site's entries, and which sites need an index file."""
    shards = (ordered.withColumn("shard_no", F.ceil(F.col("seq") / F.lit(shard_size)).cast("int"))
              .groupBy("site_id", "shard_no")
              .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                   F.count("*").alias("urls")))
    counts = shards.groupBy("site_id").agg(F.count("*").alias("_shards"))
    return (shards.join(counts, "site_id")
            .withColumn("needs_index", F.col("_shards") > 1).drop("_shards"))


def _header(is_mobile, debug, stylesheet: str | None, index: bool = False):
    comment = F.when(debug, F.lit(f"<!-- Debug: {GENERATOR} -->")).otherwise(F.lit(f"<!-- Generator: {GENERATOR} -->"))
    parts = [F.lit('<?xml version="1.0" encoding="UTF-8"?>'), comment]
    if stylesheet and not index:
        parts.append(F.when(~is_mobile, F.lit(f'<?xml-stylesheet type="text/xsl" href="{stylesheet}" ?>')))
    if index:
        parts.append(F.lit(f'<sitemapindex xmlns="{SITEMAP_NS}">'))
    else:
        parts.append(F.concat(F.lit(f'<urlset xmlns="{SITEMAP_NS}"'),
                              F.when(is_mobile, F.lit(f' xmlns:mobile="{MOBILE_NS}"')).otherwise(F.lit("")),
                              F.lit(">")))
    return F.concat_ws("\n", *parts)


def sitemap_documents(ordered: DataFrame, site_rows: DataFrame, shard_size: int = SHARD_SIZE,
                      stylesheet: str | None = None) -> DataFrame:
    """Every line of every sitemap file: (site_id, file_name, line_no, text, urls).

    ``site_rows`` lists the sites to write with ``base``, ``mobile_sitemap``
    and ``debug``.  A site with up to ``shard_size`` entries gets one
    ``sitemap.xml``; a larger one gets ``sitemap-N.xml`` shards and an index
    ``sitemap.xml`` listing them.  A site without entries still gets a header
    and an empty ``urlset``.  Files are the lines joined by newlines, with no
    newline after the closing tag.
    """
    sites = site_rows.select("site_id", "base", F.col("mobile_sitemap").alias("is_mobile"), "debug")
    blocks = render_blocks(ordered, site_rows)
    # One row per file at most, so that a site's entries need not meet in one task to be told their file.
    shards = broadcast_if_small(sitemap_shards(ordered, shard_size).select("site_id", "shard_no", "urls", "needs_index"))
    files = (sites.join(shards, "site_id", "left")
             .withColumn("needs_index", F.coalesce(F.col("needs_index"), F.lit(False)))
             .withColumn("file_name", F.when(F.col("needs_index"),
                                             F.concat(F.lit("sitemap-"), F.col("shard_no"), F.lit(".xml")))
                         .otherwise(F.lit("sitemap.xml"))))
    headers = files.select("site_id", "file_name", F.lit(0).cast("bigint").alias("line_no"),
                           _header(F.col("is_mobile"), F.col("debug"), stylesheet).alias("text"),
                           F.lit(0).cast("bigint").alias("urls"))
    footers = files.select("site_id", "file_name", F.lit(FOOTER_LINE).cast("bigint").alias("line_no"),
                           F.lit("</urlset>").alias("text"), F.lit(0).cast("bigint").alias("urls"))
    body = (blocks.join(shards.where("shard_no = 1").select("site_id", "needs_index"), "site_id")
            .withColumn("shard_no", F.ceil(F.col("seq") / F.lit(shard_size)).cast("int"))
            .select("site_id",
                    F.when(F.col("needs_index"), F.concat(F.lit("sitemap-"), F.col("shard_no"), F.lit(".xml")))
                    .otherwise(F.lit("sitemap.xml")).alias("file_name"),
                    F.col("seq").alias("line_no"), F.col("block").alias("text"),
                    F.lit(1).cast("bigint").alias("urls")))
    indexed = files.where("needs_index")
    index_head = (indexed.select("site_id", "is_mobile", "debug").distinct()
                  .select("site_id", F.lit("sitemap.xml").alias("file_name"),
                          F.lit(0).cast("bigint").alias("line_no"),
                          _header(F.col("is_mobile"), F.col("debug"), None, index=True).alias("text"),
                          F.lit(0).cast("bigint").alias("urls")))
    index_rows = indexed.select(
        "site_id", F.lit("sitemap.xml").alias("file_name"), F.col("shard_no").cast("bigint").alias("line_no"),
        F.concat(F.lit("<sitemap>\n\t<loc>"), xml_escape(F.concat(F.col("base"), F.lit("/"), F.col("file_name"))),
                 F.lit("</loc>\n</sitemap>")).alias("text"),
        F.lit(0).cast("bigint").alias("urls"))
    index_foot = index_head.select("site_id", "file_name", F.lit(FOOTER_LINE).cast("bigint").alias("line_no"),
                                   F.lit("</sitemapindex>").alias("text"), "urls")
    return (headers.unionByName(body).unionByName(footers)
            .unionByName(index_head).unionByName(index_rows).unionByName(index_foot))
