"""Near-duplicate documents by b-bit MinHash.

Every text's set of word shingles gets 512 minima.  Six minima at a time form one of 42 bands;
texts that share a band are candidates.  Two bits of a hash of every minimum are packed into
sixteen 64-bit words: bit counts of two packed signatures, corrected for chance agreement,
estimate the similarity, and only pairs that could reach the threshold (5 standard errors
below it or better) are confirmed on their full sets.

Large groups of copies stay cheap.  Texts with equal sets are one class from the start.  The
member that shares most bands with others is the centre of a band, and every other member is
compared with it.  That comparison keeps the shingles in which the two differ; any two members
then differ in as many shingles as these short lists do, so their exact similarity follows without
their texts.  Only pairs between different components need it, and only the few pairs whose
band has a centre too far away from them are confirmed on full texts.  So no link between
different texts is lost (a pair at the threshold misses all bands with a probability below 1e-5),
and the pairs that are written grow with the rows, not with the square of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlmap.llm.components import connected_components
from crawlmap.llm.storage import read_corpus, staged
from crawlmap.llm.text_arrays import mix, shingle_sets
from crawlmap.session import ship_library

SHINGLE_WORDS = 5
MINIMA, BAND_MINIMA, BANDS = 512, 6, 42
_random = np.random.default_rng(20260701)
_FACTORS = _random.integers(0, 2**32, MINIMA, dtype=np.uint32)[:, None] | np.uint32(1)
_MASKS = _random.integers(0, 2**32, MINIMA, dtype=np.uint32)[:, None]
#: Members are compared with a centre down to this much below the threshold.
CENTRE_PERCENT = 15
#: Rows of one key in a task; a key with more is dealt out over several.
KEY_ROWS, HEAVY_KEYS = 1000, 4096
_SKETCH = "doc_id bigint, n_shingles bigint, digest_a bigint, digest_b bigint, signature array<bigint>, bands array<bigint>"


def _minima(shingles: np.ndarray) -> np.ndarray:
    low = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(shingles), 4096):
        part = shingles[start:start + 4096].astype(np.uint32)[None, :]
        np.minimum(low, ((part ^ _MASKS) * _FACTORS).min(axis=1), out=low)
    return low


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(values).view(np.int64).ravel())


def _sketch_batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_shingles", "digest_a", "digest_b", "signature", "bands"]
    shifts = np.arange(0, 64, 2, dtype=np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        low = np.zeros((batch.num_rows, MINIMA), np.uint32)
        digests = np.zeros((batch.num_rows, 3), np.uint64)
        for row, shingles in enumerate(shingle_sets(batch.column(1), width)):
            if len(shingles):
                low[row] = _minima(shingles)
                digests[row] = len(shingles), shingles.sum(), mix(shingles).sum()
        # The low bits of a minimum follow from those of its shingle alone, so in small sets they would agree all at once.
        bits = mix(low.astype(np.uint64)) & np.uint64(3)
        signature = (bits.reshape(-1, MINIMA // 32, 32) << shifts).sum(axis=2, dtype=np.uint64)
        bands = np.arange(1, BANDS + 1, dtype=np.uint64)[None, :].repeat(len(low), axis=0)
        for k in range(BAND_MINIMA):
            bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + low[:, k:BANDS * BAND_MINIMA:BAND_MINIMA].astype(np.uint64))
        counts = [pa.array(digests[:, k].view(np.int64)) for k in range(3)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *counts, _lists(signature), _lists(bands)], names)


def sketches(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Set size, set digest, packed 2-bit minima and band keys of every text of docs(doc_id, text)."""
    ship_library()
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text")).mapInArrow(
        lambda batches: _sketch_batches(batches, width), _SKETCH)


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity estimated from two packed signatures, corrected for chance agreement (1 in 4)."""
    differing = F.lit(0)
    for k in range(MINIMA // 32):
        bits = F.get(a, F.lit(k)).bitwiseXOR(F.get(b, F.lit(k)))
        differing += F.bit_count(bits.bitwiseOR(F.shiftright(bits, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    return (F.lit(1.0) - differing / MINIMA - 0.25) / 0.75


def _could_link(a: str, b: str, percent: int) -> Column:
    """False only where two sketched sets can't be as similar as ``percent``."""
    agreeing = 0.25 + 0.75 * percent / 100
    margin = 5 * math.sqrt(agreeing * (1 - agreeing) / MINIMA) / 0.75
    sizes = [F.col(f"{side}.n_shingles") for side in (a, b)]
    return ((100 * F.least(*sizes) >= percent * F.greatest(*sizes))
            & (estimated_similarity(F.col(f"{a}.signature"), F.col(f"{b}.signature")) >= percent / 100 - margin))


def _spread(many: DataFrame, few: DataFrame, key: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both sides of a join on ``key`` with a part number, so that no task gets all rows of a common key.

    Keys with more than ``KEY_ROWS`` rows and a 4,096th of all rows are listed in a broadcast table
    of at most 4,096 rows; the rows of ``few`` are repeated for each part of such a key.
    """
    most = F.lit(max(KEY_ROWS, many.count() / HEAVY_KEYS))
    heavy = F.broadcast(many.groupBy(key).agg(F.ceil(F.count("*") / most).alias("parts")).where("parts > 1"))
    parts = F.coalesce("parts", F.lit(1))
    dealt = many.join(heavy, key, "left").withColumn("part", F.pmod(F.xxhash64("doc_id"), parts)).drop("parts")
    repeated = few.join(heavy, key, "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1))).drop("parts")
    return dealt, repeated, [key, "part"]


def _similar(a: int, b: int, shared: int, percent: int) -> bool:
    return shared > 0 and 100 * shared >= percent * (a + b - shared)


def _compare_batches(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked, differing = [], []
        for a, b in zip(shingle_sets(batch.column(2), width), shingle_sets(batch.column(3), width)):
            apart = np.setxor1d(a, b, assume_unique=True)
            linked.append(_similar(len(a), len(b), (len(a) + len(b) - len(apart)) // 2, percent))
            differing.append(apart.view(np.int64))
        offsets = np.concatenate([[0], np.cumsum([len(part) for part in differing])]).astype(np.int32)
        values = np.concatenate([np.zeros(0, np.int64), *differing])
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(linked, pa.bool_()), pa.ListArray.from_arrays(offsets, values)],
                                         ["doc_id", "centre", "linked", "differing"])


def _compared(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Exact comparison of the pairs (doc_id, centre): linked, and the shingles that only one of them has.

    Where an id has several texts, any of them may link it; ``near`` then is false, as its
    differences are not those of one text.
    """
    centres = texts.select(F.col("doc_id").alias("centre"), F.col("text").alias("centre_text")).join(pairs.select("centre").distinct(), "centre", "left_semi")
    many, few, key = _spread(pairs, centres, "centre")
    return (many.join(texts, "doc_id").join(few, key).select("doc_id", "centre", "text", "centre_text")
            .mapInArrow(lambda batches: _compare_batches(batches, width, percent),
                        "doc_id bigint, centre bigint, linked boolean, differing array<bigint>")
            .groupBy("doc_id", "centre").agg(F.max("linked").alias("linked"), F.min("differing").alias("differing"), F.max("differing").alias("most"))
            .select("doc_id", "centre", "linked", "differing", (F.col("differing") == F.col("most")).alias("near")))


def _links_around_centres(compared: DataFrame, sizes: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Links between components among the members of each centre, from their differences to it alone."""
    members = (compared.where("near").select("doc_id", "centre", "differing").join(sizes, "doc_id").join(parts, "doc_id", "left")
               .withColumn("component", F.coalesce("component", "doc_id")))
    members = staged(members, "members")
    main = (members.groupBy("centre", "component").agg(F.count("*").alias("n"))
            .groupBy("centre").agg(F.max_by("component", "n").alias("main"), F.count("*").alias("components")).where("components > 1"))
    mixed = members.join(main.select("centre", "main"), "centre")
    many, few, key = _spread(mixed, mixed.where("component <> main").select(
        "centre", *[F.col(c).alias(f"other_{c}") for c in ("doc_id", "n_shingles", "differing", "component")]), "centre")
    total = F.col("n_shingles") + F.col("other_n_shingles")
    lengths = F.size("differing"), F.size("other_differing")

    def near(apart):
        return 100 * (total - apart) >= percent * (total + apart)

    apart = lengths[0] + lengths[1] - 2 * F.size(F.array_intersect("differing", "other_differing"))
    found = many.join(few, key).where(
        (F.col("component") != F.col("other_component")) & ((F.col("component") == F.col("main")) | (F.col("doc_id") > F.col("other_doc_id")))
        & near(F.abs(lengths[0] - lengths[1])) & near(apart))
    return found.groupBy(F.col("other_doc_id").alias("a"), "component").agg(F.min("doc_id").alias("b")).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents that share ``percent`` or more of their distinct word shingles.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: doc_id, n_shingles, component_id (the smallest doc_id reachable over links)
    and kept (doc_id = component_id).  Null and empty texts have no shingles and stay alone.
    A row without doc_id is never linked: its component_id is null and it is kept.  Rows that
    repeat a doc_id count as versions of one document and are classed row by row.
    """
    docs = docs.select("doc_id", "text")
    known = staged(sketches(docs, width), "sketches")
    digest = ["n_shingles", "digest_a", "digest_b"]
    classes = known.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*digest).agg(F.min("doc_id").alias("first_id"))
    members = staged(known.select("doc_id", *digest).join(classes, digest, "left"), "classes")
    firsts = staged(known.join(members.where("doc_id = first_id").select("doc_id", *digest).distinct(),
                               ["doc_id", *digest], "left_semi")
                    .select("doc_id", "n_shingles", "signature", "bands"), "class-sketches")

    buckets = firsts.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = staged(buckets.join(sizes, "bucket"), "shared-bands")
    # The original of many edited copies agrees with each of them more often than they do with each other.
    popular = shared.groupBy("doc_id").agg(F.sum("n").alias("popularity"))
    centres = (shared.join(popular, "doc_id").groupBy("bucket").agg(F.max(F.struct("popularity", (-F.col("doc_id")).alias("id"))).alias("top"))
               .select("bucket", (-F.col("top.id")).alias("centre")))
    shared = staged(shared.join(centres, "bucket").select("bucket", "doc_id", "centre"), "centred-bands")
    sized = firsts.select("doc_id", "n_shingles", "signature")
    pairs = staged(shared.where("doc_id <> centre").select("doc_id", "centre").distinct().join(sized.alias("x"), "doc_id")
                   .join(sized.alias("y"), F.col("centre") == F.col("y.doc_id"))
                   .where(_could_link("x", "y", max(1, percent - CENTRE_PERCENT))).select("x.doc_id", "centre"), "central-pairs")
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")

    def texts_of(chosen: DataFrame) -> DataFrame:
        ids = chosen.select(F.explode(F.array("doc_id", "centre")).alias("doc_id")).distinct()
        return staged(texts.join(ids, "doc_id", "left_semi"), "candidate-texts")

    compared = staged(_compared(pairs, texts_of(pairs), width, percent), "compared")
    parts = staged(connected_components(compared.where("linked").select(F.col("doc_id").alias("a"), F.col("centre").alias("b")))
                   .withColumnRenamed("node", "doc_id"), "parts")
    around = _links_around_centres(compared, firsts.select("doc_id", "n_shingles"), parts, percent)

    placed = staged(shared.join(parts, "doc_id", "left").join(compared.select("doc_id", "centre", "near"), ["doc_id", "centre"], "left")
                    .select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"),
                            F.coalesce("near", F.col("doc_id") == F.col("centre")).alias("near")), "placed")
    far = placed.groupBy("bucket").agg(F.bool_and("near").alias("all_near"), F.min("component").alias("low"), F.max("component").alias("high"))
    rows = staged(placed.join(far.where("NOT all_near AND low < high").select("bucket"), "bucket").join(firsts, "doc_id"), "far-members")
    x, y = rows.where("NOT near").alias("x"), rows.alias("y")
    earlier = F.slice("x.bands", F.lit(1), F.array_position("x.bands", F.col("x.bucket")).cast("int") - 1)
    across = x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.component") != F.col("y.component"))
                    & (F.col("y.near") | (F.col("x.doc_id") < F.col("y.doc_id")))
                    & _could_link("x", "y", percent)
                    & ~F.arrays_overlap(earlier, F.col("y.bands")))
    rest = staged(across.select(F.greatest("x.doc_id", "y.doc_id").alias("doc_id"), F.least("x.doc_id", "y.doc_id").alias("centre")).distinct(),
                  "far-pairs")
    links = (_compared(rest, texts_of(rest), width, percent).where("linked").select(F.col("doc_id").alias("a"), F.col("centre").alias("b"))
             .unionByName(around)
             .unionByName(parts.where("doc_id <> component").select(F.col("doc_id").alias("a"), F.col("component").alias("b"))))
    final = connected_components(links).withColumnRenamed("node", "first_id")

    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id"))
    return members.join(final, "first_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Keep one document of every near-duplicate group, with all columns of ``docs``.

    Rows that repeat a kept doc_id are copies of it, of which one stays; rows without
    doc_id all stay.
    """
    found = near_duplicates(docs, percent).where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("_id")).agg(
        F.max("kept").alias("_kept"), F.count("*").alias("_rows"))
    odd = staged(found.where("NOT _kept OR _rows > 1"), "dropped-copies")
    judged = docs.join(odd, docs["doc_id"] == odd["_id"], "left")
    single = judged.where("_id IS NULL").select(*[docs[c] for c in docs.columns])
    repeated = judged.where("_kept").select(*[docs[c] for c in docs.columns]).dropDuplicates(["doc_id"])
    return single.unionByName(repeated)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at 85 % shared five-word shingles."""
    return near_duplicates(read_corpus(spark, tables_dir, "documents"), percent=85)
