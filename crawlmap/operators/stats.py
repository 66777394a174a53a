"""Listing statistics: blog, author and date-archive totals over public posts.

Redirected, hidden and excluded posts still count in every listing.  Posts are reduced once to
totals per site, author and publication day; every statistic rolls those up.  ``write_totals``
keeps the daily totals as a table and ``update_totals`` brings it up to date from the days that
changed posts touch, so statistics of a large corpus follow its edits without reading it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlmap.functions.frequency import days_per_change
from crawlmap.functions.text import day
from crawlmap.session import cut_lineage

# Age, in days from the period start, beyond which an archive period has no signal.
ARCHIVE_CUTOFF_DAYS = {"year": 450, "month": 45, "day": 10}


DAILY_TOTALS = "site_id bigint, post_author bigint, pub_day date, num_posts bigint, protected_posts bigint, lastmod date"


def daily_totals(posts: DataFrame) -> DataFrame:
    """Published posts per site, author and publication day (null where the date is missing)."""
    published = posts.where((F.col("post_type") == "post") & (F.col("post_status") == "publish"))
    public = F.coalesce(F.col("post_password"), F.lit("")) == ""
    return (published.groupBy("site_id", "post_author", day(F.col("post_date")).alias("pub_day"))
            .agg(F.count(F.when(public, F.lit(1))).alias("num_posts"), F.count(F.when(~public, F.lit(1))).alias("protected_posts"),
                 F.max(F.when(public, day(F.col("post_modified")))).alias("lastmod")))


def _month(pub_day):
    return F.coalesce(F.date_format(pub_day, "yyyy-MM"), F.lit("undated"))


def write_totals(posts: DataFrame, path: str) -> DataFrame:
    """Write the daily totals of all posts as a table with one partition per month, and return it."""
    daily_totals(posts).withColumn("month", _month("pub_day")).write.partitionBy("month").parquet(path)
    return read_totals(posts.sparkSession, path)


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{DAILY_TOTALS}, month string").parquet(path)


def update_totals(posts: DataFrame, changed: DataFrame, path: str) -> DataFrame:
    """Recompute the days of ``changed`` from the current posts; months without a changed day keep their files.

    ``changed(site_id, post_date)`` holds the publication date of every added, edited or deleted
    post, both the old and the new one where an edit moved it.  Days that lost all their posts
    keep a row of zeros.
    """
    spark = posts.sparkSession
    days = cut_lineage(changed.select("site_id", day(F.col("post_date")).alias("pub_day")).distinct())
    months = [row.month for row in days.select(_month("pub_day").alias("month")).distinct().collect()]
    if not months:
        return read_totals(spark, path)
    first, last = days.agg(F.min("pub_day"), F.max("pub_day")).first()
    span = F.col("post_date").isNull()
    if first is not None:  # lets the scan skip row groups of other times
        span |= (F.col("post_date") >= F.lit(first)) & (F.col("post_date") < F.date_add(F.lit(last), 1))

    def touched(rows: DataFrame, pub_day, how: str) -> DataFrame:
        return rows.join(days.alias("d"), (rows["site_id"] == F.col("d.site_id")) & pub_day.eqNullSafe(F.col("d.pub_day")), how)

    current = posts.where(span)
    none = days.select("site_id", F.lit(None).cast("bigint").alias("post_author"), "pub_day", F.lit(0).cast("bigint").alias("num_posts"),
                       F.lit(0).cast("bigint").alias("protected_posts"), F.lit(None).cast("date").alias("lastmod"))
    kept = read_totals(spark, path).where(F.col("month").isin(months)).drop("month")
    rows = (touched(kept, kept["pub_day"], "left_anti").unionByName(none)
            .unionByName(daily_totals(touched(current, day(current["post_date"]), "left_semi"))))
    (rows.withColumn("month", _month("pub_day")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))
    return read_totals(spark, path)


def blog_stats(totals: DataFrame, as_of: str) -> DataFrame:
    """Per site with a public post: count, last change, days per post, protected count."""
    agg = totals.groupBy("site_id").agg(
        F.sum("num_posts").alias("num_posts"), F.sum("protected_posts").alias("protected_posts"), F.max("lastmod").alias("lastmod"),
        F.min(F.when(F.col("num_posts") > 0, F.col("pub_day"))).alias("_first"))
    age = F.datediff(F.lit(as_of).cast("date"), F.col("_first"))
    return (agg.where(F.col("num_posts") > 0)
            .select("site_id", "num_posts", "protected_posts", "lastmod",
                    days_per_change(age, F.col("num_posts")).alias("interval_days")))


def author_stats(totals: DataFrame, as_of: str) -> DataFrame:
    """Per (site, author) with a public post of type 'post'."""
    agg = totals.where("num_posts > 0").groupBy("site_id", "post_author").agg(
        F.sum("num_posts").alias("num_posts"), F.max("lastmod").alias("lastmod"), F.min("pub_day").alias("_first"))
    age = F.datediff(F.lit(as_of).cast("date"), F.col("_first"))
    return agg.withColumn("interval_days", days_per_change(age, F.col("num_posts"))).drop("_first")


def archive_stats(totals: DataFrame, as_of: str) -> DataFrame:
    """Per year, month and day of publication: count, last change, days per post.

    A period whose start is older than its cut-off has no signal.
    """
    dated = totals.where("num_posts > 0 AND pub_day IS NOT NULL")
    grains = [dated.groupBy("site_id", F.trunc("pub_day", unit).alias("period_start") if unit else F.col("pub_day").alias("period_start"))
              .agg(F.sum("num_posts").alias("num_posts"), F.max("lastmod").alias("lastmod"), F.min("pub_day").alias("_first"))
              .withColumn("grain", F.lit(grain)) for grain, unit in (("day", None), ("month", "month"), ("year", "year"))]
    out = grains[0].unionByName(grains[1]).unionByName(grains[2])
    as_of_day = F.lit(as_of).cast("date")
    cutoff = (F.when(F.col("grain") == "year", ARCHIVE_CUTOFF_DAYS["year"])
              .when(F.col("grain") == "month", ARCHIVE_CUTOFF_DAYS["month"])
              .otherwise(ARCHIVE_CUTOFF_DAYS["day"]))
    interval = days_per_change(F.datediff(as_of_day, F.col("_first")), F.col("num_posts"))
    return out.select(
        "site_id", "grain", "period_start", F.col("num_posts").cast("bigint").alias("num_posts"), "lastmod",
        F.when(F.datediff(as_of_day, F.col("period_start")) > cutoff, F.lit(None))
        .otherwise(interval).cast("decimal(20,4)").alias("interval_days"))


def author_roster(users: DataFrame, stats: DataFrame, frame: DataFrame) -> DataFrame:
    """Users listed as authors on listing sites: those with a public post, or all if empty authors listed."""
    counts = stats.select("site_id", F.col("post_author").alias("id"), "num_posts", "lastmod", "interval_days")
    sites = frame.where("lists_entries").select("site_id", "empty_author")
    return (users.where(F.col("is_author"))
            .join(sites, "site_id")
            .join(counts, ["site_id", "id"], "left")
            .where(F.col("num_posts").isNotNull() | F.col("empty_author"))
            .select("site_id", F.col("id").alias("user_id"), "user_nicename",
                    F.coalesce(F.col("num_posts"), F.lit(0)).cast("bigint").alias("num_posts"),
                    "lastmod", "interval_days"))
