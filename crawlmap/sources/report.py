"""Reading published sitemap files back into rows (plain or gzip, standard or mobile)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT = "url array<struct<loc:string,lastmod:string,changefreq:string,priority:string>>, sitemap array<struct<loc:string>>"
#: Places of a site's rows: shard number times this, plus the place within the file.
SHARD_ROWS = 1 << 40


#: Any element named ``sitemap``, with or without a namespace prefix; only index files have some.
INDEX_ELEMENT = r"[<:]sitemap[\s/>]"


def _texts(spark: SparkSession, paths: list[str] | str, **options: str) -> DataFrame:
    """One row per file with its whole text; a file holds at most 50,000 URLs."""
    return spark.read.options(**options).text(paths, wholetext=True).select(F.col("_metadata.file_path").alias("source"), "value")


def _documents(texts: DataFrame) -> DataFrame:
    """One row per file with its elements, their texts as they are."""
    document = F.from_xml("value", DOCUMENT, {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "false"})
    return texts.select("source", document.alias("file")).select("source", "file.*")


def _decoded(path: Column) -> Column:
    """A file path as Spark reports it, without percent-encoding; a plus sign stands for itself."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def listed_shards(index_files: DataFrame) -> list[str]:
    """Paths of the files that index files list, which lie in the folder of their index.

    One short path per 50,000 URLs, as Spark's own file listing holds them too.
    """
    shard = F.concat(F.regexp_extract("source", r"^(.*/)[^/]*$", 1), F.regexp_extract("loc", r"([^/]+)$", 1))
    return [row[0] for row in index_files.select(_decoded(shard)).distinct().toLocalIterator()]


def read_sitemaps(spark: SparkSession, paths: list[str] | str, file_name: str | None = None) -> DataFrame:
    """Every ``<url>`` element of the given sitemaps: source, place, loc, lastmod, changefreq, priority.

    ``paths`` are files, or with ``file_name`` (``sitemap.xml`` or ``sitemap.xml.gz``) folders that
    are searched for files of that name.  Where such a file is an index, exactly the shards that
    it lists are read, and nothing else that lies beside them.  ``place`` rises in document order
    within a folder.  Texts are as written, entities decoded; empty elements are null.
    """
    options = {"recursiveFileLookup": "true", "pathGlobFilter": file_name} if file_name else {}
    texts = _texts(spark, paths, **options)
    indexes = _documents(texts.where(F.col("value").rlike(INDEX_ELEMENT)))
    shards = listed_shards(indexes.select("source", F.explode("sitemap.loc").alias("loc")))
    if shards:
        packed = ".gz" if file_name and file_name.endswith(".gz") else ""
        texts = texts.unionByName(_texts(spark, [path + packed for path in shards]))
    files = _documents(texts)
    shard = F.coalesce(F.regexp_extract("source", r"-([0-9]+)\.xml(\.gz)?$", 1).try_cast("bigint"), F.lit(0))
    # For a plain posexplode Spark would first look for empty lists, and parse every file again for that.
    rows = files.select("source", shard.alias("shard"), F.posexplode_outer("url").alias("n", "url")).where("n IS NOT NULL")
    text = {name: F.nullif(F.col(f"url.{name}"), F.lit("")) for name in ("loc", "lastmod", "changefreq", "priority")}
    return rows.select("source", (F.col("shard") * SHARD_ROWS + F.col("n")).alias("place"), text["loc"].alias("loc"),
                       text["lastmod"].cast("date").alias("lastmod"), text["changefreq"].alias("changefreq"),
                       text["priority"].cast("decimal(2,1)").alias("priority"))


def sitemap_report(spark: SparkSession, paths: list[str] | str, file_name: str | None = None) -> DataFrame:
    """``read_sitemaps`` for inspection: the frequency is shown with its first letter upper-cased."""
    freq = F.col("changefreq")
    return read_sitemaps(spark, paths, file_name).select(
        "source", "loc", "lastmod", F.concat(F.upper(F.substring(freq, 1, 1)), F.substring(freq, 2, 1 << 30)).alias("frequency"), "priority")


def published_entries(spark: SparkSession, root: str, manifest: DataFrame) -> DataFrame:
    """``read_sitemaps`` of all files under ``root``, with the site_id whose manifest path has the file's folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    base = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).makeQualified(path).toString().rstrip("/")
    folder = r"^(.*)/[^/]*$"
    owners = manifest.select("site_id", F.regexp_extract("path", folder, 1).alias("_folder"))
    files = read_sitemaps(spark, root, "sitemap.xml")
    relative = F.substring(_decoded(F.col("source")), len(base) + 2, 1 << 30)
    return files.withColumn("_folder", F.regexp_extract(relative, folder, 1)).join(owners, "_folder").drop("_folder")
