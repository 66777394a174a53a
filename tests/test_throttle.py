"""The per-site rebuild throttle: worked example, brute-force fold, lateness, stream = batch."""

import datetime as dt
import os
import random
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from crawlmap.sources.tables import SCHEMAS, ContentTables
from crawlmap.streaming.saves import late_saves, rebuild_schedule, relevant_saves, throttle_windows
from crawlmap.streaming.throttle import Stamping, closed_windows, run_throttle, save_stream

T0 = dt.datetime(2026, 6, 1, 12, 0, 0)


def _event(eid, site, seconds, status="publish", revision=False, can_edit=True, password=""):
    return (eid, site, T0 + dt.timedelta(seconds=seconds), 7, revision, can_edit, status, password)


def _fold(rows, delay=600):
    """Sequential reference: per site in time order, open a window unless inside the current one."""
    by_site = defaultdict(list)
    for site, ts, eid in rows:
        by_site[site].append((ts, eid))
    out = set()
    for site, saves in by_site.items():
        start, count = None, 0
        for ts, _ in sorted(saves):
            if start is None or ts >= start + dt.timedelta(seconds=delay):
                if start is not None:
                    out.add((site, start + dt.timedelta(seconds=delay), start, count))
                start, count = ts, 0
            count += 1
        out.add((site, start + dt.timedelta(seconds=delay), start, count))
    return out


def test_worked_example(spark):
    events = spark.createDataFrame(
        [_event(1, 1, 0), _event(2, 1, 300), _event(3, 1, 599), _event(4, 1, 600), _event(5, 1, 1300),
         _event(6, 1, 100, revision=True), _event(7, 1, 50, status="draft"), _event(3, 1, 599)],
        SCHEMAS["save_events"])
    got = sorted((r["due_at"], r["saves"]) for r in rebuild_schedule(events).collect())
    assert got == [(T0 + dt.timedelta(seconds=600), 3), (T0 + dt.timedelta(seconds=1200), 1),
                   (T0 + dt.timedelta(seconds=1900), 1)]


def test_matches_sequential_fold(spark, sf001):
    t = ContentTables(spark, sf001)
    saves = relevant_saves(t.save_events).select("site_id", "ts", "event_id").collect()
    expected = _fold([(r["site_id"], r["ts"], r["event_id"]) for r in saves])
    got = {(r["site_id"], r["due_at"], r["first_save"], r["saves"])
           for r in rebuild_schedule(t.save_events).collect()}
    assert got == expected


def test_late_saves_brute_force(spark, sf001):
    t = ContentTables(spark, sf001)
    events = sorted({(r["event_id"], r["ts"]) for r in t.save_events.select("event_id", "ts").collect()})
    relevant = {r["event_id"] for r in relevant_saves(t.save_events).select("event_id").collect()}
    expected, high = {}, None
    for eid, ts in events:
        if high is not None and eid in relevant and ts < high - dt.timedelta(hours=1):
            expected[eid] = int((high - ts).total_seconds())
        high = ts if high is None else max(high, ts)
    got = {r["event_id"]: r["lag_seconds"] for r in late_saves(t.save_events).collect()}
    assert got == expected


def _drop_file(df, source: str, name: str) -> None:
    """Write ``df`` as one Parquet file and move it into the watched folder in one step."""
    staging = tempfile.mkdtemp(prefix="crawlmap-stage-")
    df.coalesce(1).write.mode("overwrite").parquet(staging + "/out")
    (part,) = [f for f in os.listdir(staging + "/out") if f.endswith(".parquet")]
    os.rename(f"{staging}/out/{part}", f"{source}/{name}.parquet")


def test_stream_equals_batch_across_restart(spark, sf001):
    t = ContentTables(spark, sf001)
    source = tempfile.mkdtemp(prefix="crawlmap-saves-")
    work = tempfile.mkdtemp(prefix="crawlmap-throttle-")
    ids = sorted(r["event_id"] for r in t.save_events.select("event_id").distinct().collect())
    bounds = [ids[0] - 1] + [ids[len(ids) * k // 4] for k in range(1, 4)] + [ids[-1]]
    parts = [t.save_events.where((F.col("event_id") > lo) & (F.col("event_id") <= hi))
             for lo, hi in zip(bounds, bounds[1:])]
    for i, part in enumerate(parts[:2]):
        _drop_file(part, source, f"part{i}")
    run_throttle(spark, source, work, files_per_batch=1)
    for i, part in enumerate(parts[2:], start=2):
        _drop_file(part, source, f"part{i}")
    got = run_throttle(spark, source, work, files_per_batch=1)
    late = late_saves(t.save_events).select("event_id")
    expected = throttle_windows(relevant_saves(t.save_events).join(late, "event_id", "left_anti"))
    cols = ["site_id", "due_at", "first_save", "saves"]
    assert sorted(got.select(*cols).collect()) == sorted(expected.select(*cols).collect())


def _brute_schedule(events, lateness=3600):
    """Windows of the relevant saves that are not late, one event after the other."""
    high, kept, seen = None, [], set()
    for event in sorted(events, key=lambda e: e[0]):
        event_id, site, ts, _, revision, can_edit, status, password = event
        if event_id in seen:
            continue
        seen.add(event_id)
        late = high is not None and ts < high - dt.timedelta(seconds=lateness)
        if not late and not revision and can_edit and status in ("publish", "trash") and not password:
            kept.append((site, ts, event_id))
        high = ts if high is None else max(high, ts)
    return _fold(kept)


def test_stops_at_any_point_change_nothing(spark, monkeypatch):
    """Made-up saves in seven files; the job is stopped inside a batch of each query, then goes on."""
    rng = random.Random(3)
    events, now = [], 0
    for event_id in range(1, 351):
        now += rng.choice([1, 20, 90, 400])
        lag = rng.choice([0, 0, 0, 0, 30, 700, 3599, 3600, 3601, 9000])
        events.append(_event(event_id, rng.choice([1, 1, 1, 2, 3]), now - lag, status=rng.choice(["publish", "trash", "draft"])))
    source, work = tempfile.mkdtemp(prefix="crawlmap-saves-"), tempfile.mkdtemp(prefix="crawlmap-throttle-")
    assert run_throttle(spark, source, work).count() == 0

    def arrive(k):
        part = events[50 * k:50 * (k + 1)] + events[max(0, 50 * k - 3):50 * k]  # the last rows of the file before come again
        _drop_file(spark.createDataFrame(part, SCHEMAS["save_events"]), source, f"part{k}")

    for k in range(4):
        arrive(k)
    stamp = Stamping.__call__

    def stopped(self, batch, batch_id):
        stamp(self, batch, batch_id)
        if batch_id == 2:
            raise RuntimeError("stopped after writing, before the batch counts")

    monkeypatch.setattr(Stamping, "__call__", stopped)
    with pytest.raises(Exception, match="stopped after writing"):
        run_throttle(spark, source, work, files_per_batch=1)
    monkeypatch.setattr(Stamping, "__call__", stamp)
    columns = ["site_id", "due_at", "first_save", "saves"]
    found = run_throttle(spark, source, work, files_per_batch=1).select(*columns).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == _brute_schedule(events[:200])
    closed = {tuple(r) for r in closed_windows(spark, work).collect()}
    assert closed

    for k in range(4, 7):
        arrive(k)
    found = run_throttle(spark, source, work).select(*columns).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == _brute_schedule(events)
    assert closed < {tuple(r) for r in closed_windows(spark, work).collect()}


def test_memory_of_redeliveries_levels_off(spark):
    """Made-up saves an hour and a half apart: only the ids of the last two files are remembered."""
    source, out = tempfile.mkdtemp(prefix="crawlmap-saves-"), tempfile.mkdtemp(prefix="crawlmap-relevant-")
    for k in range(5):
        rows = [_event(10 * k + n, 1, 5400 * k + n) for n in range(10)]
        _drop_file(spark.createDataFrame(rows + rows[:3], SCHEMAS["save_events"]), source, f"part{k}")
    stream = relevant_saves(save_stream(spark, source, files_per_batch=1))
    query = stream.writeStream.format("parquet").option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start(f"{out}/rows")
    query.awaitTermination()
    assert sorted(r.event_id for r in spark.read.parquet(f"{out}/rows").collect()) == list(range(50))
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 20
