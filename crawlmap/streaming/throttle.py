"""The rebuild throttle over a live stream of saves, restartable from its checkpoints.

Two streaming queries run one after the other:

1. *Stamping* drops redelivered saves (``dropDuplicatesWithinWatermark``, so its memory of ids
   levels off) and saves that come too late: more than ``lateness`` behind the largest ``ts`` of
   any earlier event.  That mark depends on the order of events alone, not on how files were cut
   into batches; one row carries it from batch to batch.  The saves that count are written out.
2. *Waiting* keeps the saves of each site in Spark's RocksDB state store until an event-time
   timer says that their window can't change any more, and then emits it once.  A batch appends
   its new saves to the state; saves that already wait are not written again.

``schedule_so_far`` reads the emitted windows plus the windows that the saves still in the state
store form now, so its rows are complete at any time.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from crawlmap.operators.sequence import prefix_scan
from crawlmap.session import checkpoint_dir, cut_lineage, ship_library
from crawlmap.sources.tables import SCHEMAS
from crawlmap.streaming.saves import LATENESS_SECONDS, REBUILD_DELAY_SECONDS, _MICROS, relevant_saves, throttle_windows, without_redeliveries

STAMPED = "event_id bigint, site_id bigint, ts timestamp"
MARK = "max_t bigint"
WINDOW = "site_id bigint, due_at timestamp, first_save timestamp, saves bigint"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class SiteThrottle(StatefulProcessor):
    """One site's waiting saves; a timer at the end of its earliest window closes it."""

    def __init__(self, delay_us: int):
        self.delay = delay_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", "t bigint")
        self.first = handle.getValueState("first", "t bigint")

    def _close_at(self, t: int) -> int:
        return -(-(t + self.delay) // 1000)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        times = [(row.t,) for row in rows]
        self.waiting.appendList(times)
        earliest = min(times)
        known = self.first.get() if self.first.exists() else None
        if known is None or earliest[0] < known[0]:
            if known is not None:
                self.handle.deleteTimer(self._close_at(known[0]))
            self.first.update(earliest)
            self.handle.registerTimer(self._close_at(earliest[0]))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        now = timerValues.getCurrentWatermarkInMs()
        times = sorted(row[0] for row in self.waiting.get())
        start, windows = 0, []
        while start < len(times) and self._close_at(times[start]) <= now:
            stop = start
            while stop < len(times) and times[stop] < times[start] + self.delay:
                stop += 1
            windows.append(Row(site_id=key[0], t=times[start], saves=stop - start))
            start = stop
        if start < len(times):
            self.waiting.put([(t,) for t in times[start:]])
            self.first.update((times[start],))
            self.handle.registerTimer(self._close_at(times[start]))
        else:
            self.waiting.clear()
            self.first.clear()
        return iter(windows)


def save_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Save events as a stream (fixed schema) from Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(SCHEMAS["save_events"])
    if source_dir.endswith(".parquet"):
        folder, name = source_dir.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        source_dir = folder
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


class Stamping:
    """``foreachBatch`` hook: write a batch's relevant saves that are not late, and the new mark."""

    def __init__(self, work_dir: str, lateness_seconds: int):
        self.work, self.lateness = work_dir, lateness_seconds * _MICROS

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        spark = events.sparkSession
        before = spark.read.schema(MARK).parquet(f"{self.work}/marks/batch={batch_id - 1}").first().max_t
        high = prefix_scan(events.select("event_id", F.unix_micros("ts").alias("_t")), [], ["event_id"], value_col="_t", op="max",
                           out_col="_high", inclusive=False)
        high = high.withColumn("_high", F.greatest("_high", F.lit(before).cast("bigint")))
        on_time = high.where(F.col("_high").isNull() | (F.col("_t") >= F.col("_high") - self.lateness)).select("event_id")
        saves = relevant_saves(events).join(on_time, "event_id", "left_semi").select("event_id", "site_id", "ts")
        saves.write.mode("overwrite").parquet(f"{self.work}/saves/batch={batch_id}")
        mark = high.agg(F.greatest(F.max("_t"), F.lit(before).cast("bigint")).alias("max_t"))
        mark.write.mode("overwrite").parquet(f"{self.work}/marks/batch={batch_id}")


@contextmanager
def _rocksdb(spark: SparkSession):
    """Queries started inside keep their state in RocksDB; the session's own choice comes back afterwards."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)


def _run(stream: DataFrame, hook, checkpoint: str) -> None:
    """Process all that is available now, from where the checkpoint left off."""
    query = stream.writeStream.foreachBatch(hook).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def run_throttle(spark: SparkSession, source_dir: str, work_dir: str, delay_seconds: int = REBUILD_DELAY_SECONDS,
                 lateness_seconds: int = LATENESS_SECONDS, files_per_batch: int | None = None) -> DataFrame:
    """Process every available save file and return the schedule so far: site_id, due_at, first_save, saves.

    ``work_dir`` holds the checkpoints, the stamped saves and the emitted windows; calling again
    after a stop at any point resumes there.  Every batch overwrites its own folder when Spark
    runs it again, so no window is lost or repeated.
    """
    checkpoint_dir(spark)
    ship_library()
    work = work_dir.rstrip("/")
    # Batches count from 0: these stand for the time before, and let every table be read from the start.
    for name, start in (("marks", spark.range(1).select(F.lit(None).cast("bigint").alias("max_t"))),
                        ("saves", spark.createDataFrame([], STAMPED)), ("windows", spark.createDataFrame([], WINDOW))):
        start.coalesce(1).write.mode("ignore").parquet(f"{work}/{name}/batch=-1")
    with _rocksdb(spark):
        _run(without_redeliveries(save_stream(spark, source_dir, files_per_batch), lateness_seconds), Stamping(work, lateness_seconds), f"{work}/stamping")
        stamped = spark.readStream.schema(STAMPED).option("recursiveFileLookup", "true").parquet(f"{work}/saves")
        windows = (stamped.select("site_id", "ts", F.unix_micros("ts").alias("t"))
                   .withWatermark("ts", f"{lateness_seconds + 1} seconds").groupBy("site_id")
                   .transformWithState(SiteThrottle(delay_seconds * _MICROS), "site_id bigint, t bigint, saves bigint", "append", "EventTime"))
        _run(windows.select("site_id", F.timestamp_micros(F.col("t") + delay_seconds * _MICROS).alias("due_at"),
                            F.timestamp_micros("t").alias("first_save"), "saves"),
             lambda rows, batch_id: rows.write.mode("overwrite").parquet(f"{work}/windows/batch={batch_id}"), f"{work}/waiting")
    return schedule_so_far(spark, work, delay_seconds)


def closed_windows(spark: SparkSession, work_dir: str) -> DataFrame:
    """The windows that can't change any more."""
    return spark.read.schema(WINDOW).option("recursiveFileLookup", "true").parquet(f"{work_dir.rstrip('/')}/windows")


def open_windows(spark: SparkSession, work_dir: str, delay_seconds: int = REBUILD_DELAY_SECONDS) -> DataFrame:
    """The windows that the saves in the state store form now."""
    state = spark.read.format("statestore").option("stateVarName", "waiting").load(f"{work_dir.rstrip('/')}/waiting")
    waiting = state.select(F.col("key.site_id"), F.monotonically_increasing_id().alias("event_id"),
                           F.timestamp_micros("list_element.t").alias("ts"))
    return throttle_windows(cut_lineage(waiting), delay_seconds)


def schedule_so_far(spark: SparkSession, work_dir: str, delay_seconds: int = REBUILD_DELAY_SECONDS) -> DataFrame:
    """All windows of the saves seen so far, closed or not."""
    return closed_windows(spark, work_dir).unionByName(open_windows(spark, work_dir, delay_seconds))
