"""Content saves and other invalidations: filtering, lateness, throttling, staleness.

``rebuild_schedule`` is the per-site throttle: the first relevant save at
``t0`` schedules a rebuild at ``t0 + delay``; saves before then are absorbed
and do not extend it; the next save opens a new window.  This is a greedy
chain, not a session or tumbling window, and it is computed without putting
a site in one task:

1. one distributed prefix count ranks each site's saves by time and, for
   every save, counts the saves earlier than its ``ts + delay``; so each save
   ``r`` knows ``next(r)``, the rank of the first save at or after its
   window end;
2. the window starts are the chain ``1, next(1), next(next(1)), ...``; it is
   found by pointer doubling: with ``J_k = next`` applied ``2^k`` times, the
   first ``2^(k+1)`` chain elements are the first ``2^k`` plus their images
   under ``J_k``.  That takes ``log2(windows per site)`` rounds of joins;
3. a window's save count is ``next(start) - start``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlmap.operators.sequence import prefix_scan
from crawlmap.session import cut_lineage

REBUILD_DELAY_SECONDS = 600
LATENESS_SECONDS = 3600
_MICROS = 1_000_000


def without_redeliveries(events: DataFrame, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Events with each ``event_id`` once.

    A stream forgets ids once they are ``lateness_seconds`` behind the latest event, so its state
    levels off; events that arrive later than that are left out.
    """
    if not events.isStreaming:
        return events.dropDuplicates(["event_id"])
    # Spark drops rows at its watermark, so it trails the latest time that still counts by a second.
    return events.withWatermark("ts", f"{lateness_seconds + 1} seconds").dropDuplicatesWithinWatermark(["event_id"])


def relevant_saves(events: DataFrame) -> DataFrame:
    """Saves that invalidate a sitemap: permitted, non-revision, published or trashed, unprotected.

    Works on a batch or a streaming DataFrame; redelivered rows (same
    ``event_id``) count once.
    """
    keep = (~F.col("is_revision") & F.col("can_edit") & F.col("post_status").isin("publish", "trash")
            & (F.coalesce(F.col("post_password"), F.lit("")) == ""))
    return (without_redeliveries(events).where(keep)
            .select("event_id", "site_id", "ts", "post_id", "post_status"))


def invalidation_log(saves: DataFrame, changes: DataFrame) -> DataFrame:
    """Every reason a site's sitemap became outdated: relevant saves and other site changes."""
    a = saves.select("site_id", "ts", F.lit("save").alias("cause"), F.lit("save").alias("kind"),
                     F.col("event_id").alias("source_id"))
    b = changes.select("site_id", "ts", "cause", F.lit("change").alias("kind"),
                       F.col("change_id").alias("source_id"))
    return a.unionByName(b).dropDuplicates(["kind", "source_id"])


def arrival_high_water(events: DataFrame) -> DataFrame:
    """Per event: the largest ``ts`` among events with a smaller ``event_id`` (micros, null for the first)."""
    per_event = (events.groupBy("event_id").agg(F.max("ts").alias("ts"))
                 .withColumn("_t", F.unix_micros("ts")))
    scanned = prefix_scan(per_event, [], ["event_id"], value_col="_t", op="max", out_col="_high",
                          inclusive=False)
    return scanned.select("event_id", "_high")


def late_saves(events: DataFrame, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Relevant saves whose ts is more than ``lateness`` behind every earlier-arrived event."""
    high = arrival_high_water(events)
    return (relevant_saves(events).join(high, "event_id")
            .where(F.unix_micros("ts") < F.col("_high") - F.lit(lateness_seconds * _MICROS))
            .select("event_id", "site_id", "ts",
                    F.floor((F.col("_high") - F.unix_micros("ts")) / F.lit(_MICROS)).cast("bigint")
                    .alias("lag_seconds")))


def _next_pointers(saves: DataFrame, delay_us: int) -> DataFrame:
    """(site_id, r, event_id, t, nxt): rank by (ts, event_id) and the rank that opens the next window."""
    base = saves.select("site_id", "event_id", F.unix_micros("ts").alias("t"))
    marks = base.select("site_id", "event_id", "t", F.lit(1).alias("_kind"), F.lit(1).cast("bigint").alias("_w"))
    probes = base.select("site_id", "event_id", (F.col("t") + F.lit(delay_us)).alias("t"),
                         F.lit(0).alias("_kind"), F.lit(0).cast("bigint").alias("_w"))
    scanned = cut_lineage(prefix_scan(marks.unionByName(probes), ["site_id"], ["t", "_kind", "event_id"],
                                      value_col="_w", op="sum", out_col="_c"))
    ranks = scanned.where("_kind = 1").select("site_id", "event_id", "t", F.col("_c").alias("r"))
    nexts = scanned.where("_kind = 0").select("site_id", "event_id", (F.col("_c") + 1).alias("nxt"))
    sizes = ranks.groupBy("site_id").agg(F.count("*").alias("_n"))
    return (ranks.join(nexts, ["site_id", "event_id"]).join(sizes, "site_id")
            .withColumn("nxt", F.when(F.col("nxt") <= F.col("_n"), F.col("nxt")))
            .withColumn("_end", F.col("_n") + 1).drop("_n"))


def throttle_windows(saves: DataFrame, delay_seconds: int = REBUILD_DELAY_SECONDS) -> DataFrame:
    """Greedy per-site windows over (site_id, event_id, ts) saves: (site_id, due_at, first_save, saves)."""
    delay_us = delay_seconds * _MICROS
    nodes = cut_lineage(_next_pointers(saves, delay_us))
    jump = cut_lineage(nodes.where(F.col("nxt").isNotNull()).select("site_id", "r", F.col("nxt").alias("j")))
    chain = cut_lineage(nodes.where("r = 1").select("site_id", "r"))
    while True:
        found = cut_lineage(chain.join(jump, ["site_id", "r"]).select("site_id", F.col("j").alias("r")))
        if found.isEmpty():
            break
        chain = cut_lineage(chain.unionByName(found).distinct())
        jump = cut_lineage(jump.alias("a").join(
            jump.select("site_id", F.col("r").alias("j"), F.col("j").alias("j2")), ["site_id", "j"])
            .select("site_id", "r", F.col("j2").alias("j")))
    starts = chain.join(nodes, ["site_id", "r"])
    return starts.select(
        "site_id",
        F.timestamp_micros(F.col("t") + F.lit(delay_us)).alias("due_at"),
        F.timestamp_micros("t").alias("first_save"),
        (F.coalesce(F.col("nxt"), F.col("_end")) - F.col("r")).cast("bigint").alias("saves"))


def rebuild_schedule(events: DataFrame, delay_seconds: int = REBUILD_DELAY_SECONDS) -> DataFrame:
    """Per-site throttle over the relevant saves of a batch of events."""
    return throttle_windows(relevant_saves(events), delay_seconds)


def rebuild_load(schedule: DataFrame) -> DataFrame:
    """Per UTC hour of ``due_at``: rebuilds, distinct sites and saves."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("due_at") / 3600) * 3600)
    return (schedule.groupBy(hour.alias("hour"))
            .agg(F.count("*").alias("rebuilds"), F.countDistinct("site_id").alias("sites"),
                 F.sum("saves").cast("bigint").alias("saves")))


def stale_sites(gate: DataFrame, log: DataFrame, current: DataFrame, now: str) -> DataFrame:
    """Active sites without a current sitemap, or whose sitemap predates their last invalidation.

    ``current`` is ``manifest_upsert`` over publications up to ``now``.
    """
    cutoff = F.lit(now).cast("timestamp")
    last = (log.where(F.col("ts") <= cutoff).groupBy("site_id")
            .agg(F.max("ts").alias("last_invalidated")))
    rows = (gate.where("active").select("site_id")
            .join(current.select("site_id", "published_at"), "site_id", "left")
            .join(last, "site_id", "left"))
    reason = (F.when(F.col("published_at").isNull(), F.lit("missing"))
              .when(F.col("last_invalidated") > F.col("published_at"), F.lit("outdated")))
    return (rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("site_id", "reason", "last_invalidated", "published_at"))
