"""Revision history: which revision days count, and each item's days per change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlmap.functions.frequency import days_per_change, frequency_label
from crawlmap.functions.text import day


def recent_revisions(posts: DataFrame, as_of: str) -> DataFrame:
    """Distinct (site_id, post_id, rev_day) revision days that count toward cadence.

    A revision counts when its day is more than two days after its item's
    publication day and strictly after ``as_of`` minus one calendar year.
    There is no upper bound.  The year bound is applied to the revisions
    before the join so it prunes the larger side early.
    """
    floor = F.add_months(F.lit(as_of).cast("date"), -12)
    revisions = (posts.where(F.col("post_type") == "revision")
                 .select("site_id", F.col("post_parent").alias("post_id"),
                         day(F.col("post_date")).alias("rev_day"))
                 .where(F.col("rev_day") > floor))
    items = (posts.where(F.col("post_type") != "revision")
             .select("site_id", F.col("id").alias("post_id"), day(F.col("post_date")).alias("pub_day"))
             .where(F.col("pub_day").isNotNull()))
    return (revisions.join(items, ["site_id", "post_id"])
            .where(F.datediff("rev_day", "pub_day") > 2)
            .select("site_id", "post_id", "rev_day")
            .distinct())


CADENCE_COLUMNS = ["revision_days", "interval_days", "lastmod", "changefreq"]


def revision_cadence(public: DataFrame, posts: DataFrame, as_of: str) -> DataFrame:
    """Per public item: revision days counted, days per change, last change day, label."""
    return with_cadence(public, posts, as_of).select("site_id", "id", *CADENCE_COLUMNS)


def with_cadence(items: DataFrame, posts: DataFrame, as_of: str) -> DataFrame:
    """``items`` with the ``CADENCE_COLUMNS`` that their revisions among ``posts`` give.

    Revision days are reduced to one count per item before the join, so an
    item with thousands of revisions still contributes one row.
    """
    counts = (recent_revisions(posts, as_of)
              .groupBy("site_id", F.col("post_id").alias("id"))
              .agg(F.count("*").alias("revision_days")))
    age = F.datediff(F.lit(as_of).cast("date"), day(F.col("post_date")))
    return (items.join(counts, ["site_id", "id"], "left")
            .select(*items.columns,
                    F.coalesce(F.col("revision_days"), F.lit(0)).cast("bigint").alias("revision_days"),
                    days_per_change(age, F.col("revision_days")).alias("interval_days"),
                    day(F.col("post_modified")).alias("lastmod"))
            .withColumn("changefreq", frequency_label(F.col("interval_days"))))
