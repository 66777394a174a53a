"""Document fingerprints from spot signatures.

Common words stand in every sentence but seldom in menus, tables or advertisements.  Each of
them anchors a spot: the chain of the next ``CHAIN`` content words after it.  A text's
fingerprint is its set of spots.  Tables and noise have few common words, so one chain in
``EVERY`` (by its hash) is a spot wherever it stands.  A text without a spot takes all its chains,
and one without a chain its whole sequence of words.

Likeness is the Jaccard similarity of two sets.  Sets whose sizes differ too much can't be alike,
so a search only pairs neighbouring size classes and, within them, sets that share one of their
first spots.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlmap.llm.storage import read_corpus, staged

#: The most common words of English, German, French and Spanish.
ANCHORS = """
a an and are as at be by for from he in is it of on or that the this to was were with
auf das dem den der des die ein eine für im ist mit nicht sich und von zu
au aux avec dans de des du en est et la le les par pas pour que qui sur un une
con del el en es la las lo los no para por que se su un una y
""".split()
CHAIN = 3
EVERY = 8
#: Documents per block of neighbouring ids.
BLOCK_BITS = 12
_WORD_END = r"[^\p{L}\p{N}]+"


def _let(value: Column, body) -> Column:
    """``body`` of a value that is worked out once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def spots(text: Column) -> Column:
    """The text's sorted distinct spots as 64-bit hashes; empty for null and empty texts."""
    text = F.coalesce(text, F.lit(""))
    found = _let(F.split(F.lower(text), _WORD_END), lambda words: _let(_content(words), _chosen))
    return F.when(F.size(found) > 0, found).when(text == "", found).otherwise(F.array(F.xxhash64(text)))


def _content(words: Column) -> Column:
    """Hashes of the words that aren't common, and whether a common word stands right before each."""
    before = F.concat(F.array(F.lit("")), words)
    kept = F.zip_with(words, before, lambda word, last: F.when(
        (word != "") & ~word.isin(ANCHORS), F.struct(F.xxhash64(word).alias("spot"), last.isin(ANCHORS).alias("anchored"))))
    return F.filter(kept, lambda w: w.isNotNull())


def _chosen(content: Column) -> Column:
    """Sorted distinct chains that are spots, or all chains where none is, or the whole short sequence."""
    chains = content
    for step in range(1, CHAIN):
        following = F.slice(content, F.lit(step + 1), F.size(content) + 1)
        chains = F.zip_with(chains, following, lambda a, b: F.when(
            b.isNotNull(), F.struct(F.xxhash64(a["spot"], b["spot"]).alias("spot"), a["anchored"].alias("anchored"))))

    def pick(all_chains: Column) -> Column:
        anchored = F.array_distinct(F.filter(all_chains, lambda c: c["anchored"] | (F.pmod(c["spot"], F.lit(EVERY)) == 0))["spot"])
        short = F.filter(F.array(F.xxhash64(content["spot"])), lambda _: F.size(content) > 0)
        return F.when(F.size(anchored) > 0, anchored).when(
            F.size(all_chains) > 0, F.array_distinct(all_chains["spot"])).otherwise(short)

    return F.array_sort(_let(F.filter(chains, lambda c: c.isNotNull()), pick))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two spot sets; two empty sets are equal (1), an empty and another differ (0)."""
    shared = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - shared
    return F.when(union == 0, 1.0).otherwise(shared / F.greatest(union, F.lit(1)))


def written(spot_set: Column) -> Column:
    """A spot set as text: 16 hexadecimal digits per spot."""
    return F.array_join(F.transform(spot_set, lambda s: F.lpad(F.lower(F.hex(s)), 16, "0")), "")


def similar_fingerprints(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs (a, b, likeness) of different fingerprints of docs(doc_id, text) that are ``least`` alike or more.

    Documents with equal fingerprints are represented by their smallest doc_id, so copies make no
    pairs.  Sizes are classed so that alike sets fall in the same or neighbouring classes.  Sorted
    by rarity, two sets alike enough share one of their first (1 - least) * size + 1 spots: only
    those are joined, rarest first, so common passages meet few others.
    """
    marked = docs.where("doc_id IS NOT NULL").select("doc_id", spots(F.col("text")).alias("spots"))
    sets = staged(marked.where(F.size("spots") > 0).groupBy("spots").agg(F.min("doc_id").alias("doc_id")), "spot-sets")
    known = sets.select("doc_id", F.explode("spots").alias("spot"))
    counts = known.groupBy("spot").agg(F.count("*").alias("n")).where("n > 1")
    ranked = known.join(counts, "spot", "left").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(1)).alias("n"), "spot"))).alias("ranked"))
    size = F.size("ranked")
    width = -math.log(least)
    first = ranked.join(sets, "doc_id").select(
        "doc_id", "spots", F.floor(F.log(size) / width).alias("size_class"),
        F.explode(F.slice("ranked", F.lit(1), size - F.ceil(size * least).cast("int") + 1)).alias("s")).where("s.n > 1")
    left = first.select("*", F.explode(F.array(F.col("size_class"), F.col("size_class") + 1)).alias("meets")).alias("x")
    right = first.alias("y")
    close = F.least(F.size("x.spots"), F.size("y.spots")) >= least * F.greatest(F.size("x.spots"), F.size("y.spots"))
    pairs = left.join(right, (F.col("x.s.spot") == F.col("y.s.spot")) & (F.col("x.meets") == F.col("y.size_class"))
                      & (F.col("x.doc_id") != F.col("y.doc_id")) & close
                      & (likeness(F.col("x.spots"), F.col("y.spots")) >= least))
    return pairs.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"),
                        likeness(F.col("x.spots"), F.col("y.spots")).alias("likeness")).distinct()


def with_next(docs: DataFrame) -> DataFrame:
    """Rows of docs(doc_id, text) with the text and the spots of the next row, in descending doc_id order.

    The first row follows the last; rows without doc_id come last, rows of one doc_id in the order
    of their texts.  Neighbouring ids share a block, and the first row of each block is lent to
    the block before it, so a task orders one block only.  One row per block is all that is
    ordered as a whole.
    """
    key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63)))
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key"),
                        F.shiftright(key, BLOCK_BITS).alias("block"))
    heads = keyed.groupBy("block").agg(F.max("key").alias("head"))
    lent_to = F.coalesce(F.lag("block").over(Window.orderBy(F.desc("block"))), F.min("block").over(Window.partitionBy()))
    heads = staged(heads.select("head", lent_to.alias("lent_to")), "block-heads")
    lent = keyed.join(heads, F.col("key") == F.col("head")).select("doc_id", "text", "key", F.col("lent_to").alias("block"))
    rows = keyed.withColumn("lent", F.lit(False)).unionByName(lent.withColumn("lent", F.lit(True)))
    order = Window.partitionBy("block").orderBy("lent", F.desc("key"), "text")
    rows = rows.withColumn("next_text", F.lead("text").over(order)).withColumn("spots", spots(F.col("text")))
    return rows.withColumn("next_spots", F.lead("spots").over(order)).where(~F.col("lent")).drop("lent", "key", "block")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document, and measure how the fingerprint takes an edit.

    The edit replaces a text's last third by the start of the next document (descending doc_id).
    near_edited and near_next are the likeness to the edited text and to the next document.
    """
    rows = with_next(read_corpus(spark, tables_dir, "documents")).withColumn("n_chars", F.length("text").cast("bigint"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.left("text", F.col("n_chars").cast("int") - third), F.left("next_text", third))
    rows = rows.withColumn("edited", edited).withColumn("edited_spots", spots(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), written(F.col("spots")).alias("fingerprint"),
        written(F.col("edited_spots")).alias("edited_fingerprint"),
        likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        likeness(F.col("spots"), F.col("next_spots")).alias("near_next"))
