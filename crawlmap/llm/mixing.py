"""Mix sources to target weights, to the word.

Every document gets a hash-random key.  Within each source documents are ordered by that key;
running totals of their sizes, first over ranges of keys and then inside the ranges, tell where
the source's budget ends.  Whole epochs come first: a source whose target is 2.4 times its size
gives every document twice and the first 40 % of its words, in key order, a third time.

A source is never one task: a range holds about one part in ``RANGES`` of a source, and only
sums per range are brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlmap.llm.storage import read_corpus, staged

WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
RANGES = 1024
WORD = r"[^\x20\x09-\x0D]++"


def words(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """(source, source_size, target) from sizes(source, size), one row per source.

    Sources in code-point order, null last, take the ``weights`` in turn and share the total
    size.  A target stops at ``most_epochs`` times its source's size; what is left over is
    shared again by weight among the others.  In the order of room per weight, a source is
    capped exactly when the share left for it and all later ones exceeds its room, so one pass
    over the sources (not the documents) settles all rounds of sharing.
    """
    totals = staged(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    rank = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary")))
    weight = F.get(F.array(*map(F.lit, weights)), ((rank - 1) % len(weights)).cast("int"))
    rows = totals.withColumn("weight", weight.cast("double")).withColumn("room", F.col("source_size") * float(most_epochs))
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").isNull(), F.col("source").cast("binary"))
    earlier, later = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("room").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    rows = rows.withColumn("level", level).withColumn("capped", F.col("level") * F.col("weight") >= F.col("room"))
    shared = F.first(F.when(~F.col("capped"), F.col("level")), ignorenulls=True).over(
        by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.when(F.col("capped"), F.col("room")).otherwise(shared * F.col("weight"))
    return rows.select("source", "source_size", target.alias("target"))


def _key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("text"))


def _mix(docs: DataFrame, weights: tuple[int, ...], most_epochs: int, seed: int) -> DataFrame:
    """``mix_sources`` plus every row's key."""
    rows = staged(docs.select(F.col("doc_id"), F.col("source"), words(F.col("text")).alias("size"), _key(seed).alias("key")), "sizes")
    targets = staged(source_targets(rows.select("source", "size"), weights, most_epochs), "targets")
    ranges = rows.withColumn("range", F.shiftrightunsigned("key", 64 - (RANGES.bit_length() - 1)))
    sums = ranges.groupBy("source", "range").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words")
    offsets = (sums.select("source", "range", before.alias("offset"))
               .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
               .withColumnsRenamed({"source": "of", "range": "of_range"}))
    placed = ranges.join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("of_range")))
    inside = F.sum("size").over(Window.partitionBy("source", "range").orderBy("key", "doc_id", "size")
                                .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    budget = F.round("target").cast("bigint")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.greatest("source_size", F.lit(1)))).otherwise(0)
    left = budget - epochs * F.col("source_size") - F.col("offset") - inside
    return placed.select("doc_id", "source", "size", "source_size", "target",
                         (epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", left))).cast("bigint").alias("taken"), "key")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS, seed: int = 0) -> DataFrame:
    """How many words the mix takes of every row of docs(doc_id, text, source).

    Returns doc_id, source, size, source_size, target and taken.  ``taken`` counts repeats; the
    document at a source's cut is taken in part, so a source's words add up to its target,
    rounded.  Null and empty texts have size 0 and are never taken.  Equal rows are ordered
    among themselves by nothing but their equality, so reruns agree.
    """
    return _mix(docs, weights, most_epochs, seed).drop("key")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """The mix itself: ``docs`` repeated as often as it takes them, with ``mix_epoch`` (from 1) and ``mix_words``.

    ``mix_words`` is a document's size but for the one at its source's cut, of which only so
    many words belong to the mix; its text stays whole.  Rows are told apart by doc_id, source and
    text, so those without doc_id take part like all others.  Columns of these two names, as an
    earlier mix leaves them, are replaced.
    """
    groups = staged(_mix(docs, weights, most_epochs, 0).groupBy(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("key").alias("_key")).agg(
        F.max("size").alias("_size"), F.min("taken").alias("_least"), F.max("taken").alias("_taken"),
        F.sum("taken").alias("_total"), F.count("*").alias("_copies")).where("_taken > 0"), "taken")

    def matched(part: DataFrame) -> DataFrame:
        return docs.join(part, (_key(0) == part["_key"]) & docs["doc_id"].eqNullSafe(part["_id"]) & docs["source"].eqNullSafe(part["_source"]))

    def repeated(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("_epoch", F.explode(F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size")).cast("int"))))
        words_taken = F.least("_size", F.col("_taken") - (F.col("_epoch") - 1) * F.col("_size"))
        return rows.select(*(docs[c] for c in docs.columns if c not in ("mix_epoch", "mix_words")), F.col("_epoch").alias("mix_epoch"), words_taken.alias("mix_words"))

    # Equal rows are neighbours in key order, so at most one group of them a source lies across its cut.
    whole = F.floor(F.col("_least") / F.col("_size")) * F.col("_size")
    place = F.row_number().over(Window.partitionBy("_key", "_source").orderBy("_key")) - 1
    rest = F.col("_total") - F.col("_copies") * whole - place * F.col("_size")
    across = matched(groups.where("_least < _taken")).withColumn("_taken", whole + F.greatest(F.lit(0), F.least("_size", rest)))
    return repeated(matched(groups.where("_least = _taken"))).unionByName(repeated(across.where("_taken > 0")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the mix takes of every document, with its source's size and target."""
    mix = mix_sources(read_corpus(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")
