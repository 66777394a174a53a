"""Distributed running aggregates (row numbers, running sums, running maxima).

A window ``partitionBy(site_id).orderBy(...)`` puts every row of a site in
one task; when one site holds a third of all rows that task becomes the job.
``prefix_scan`` computes the same running aggregate with bounded tasks:

1. range-partition all rows on (group, order) and sort within partitions, so
   each partition holds a contiguous slice of the global order;
2. scan each partition in Arrow batches (``mapInPandas``), carrying the
   running value between batches of a task;
3. aggregate each (group, partition) slice to one total -- a table with at
   most ``partitions + groups`` rows -- and turn those totals into per-slice
   offsets with a window whose groups hold at most ``partitions`` rows;
4. join the offsets back, broadcasting them only when their counted size is
   below a bound, and combine.

The scanned partitions are written before step 3 so both uses read the same
range boundaries even if a task is re-run.

``number_rows`` is the special case that counts rows.  A row's place within its
partition is all that step 2 needs then, so no row leaves the JVM.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlmap.session import cut_lineage, ship_library, stored

BROADCAST_OFFSET_ROWS = 2_000_000
_SENTINEL = np.iinfo(np.int64).min


def _segments(pdf: pd.DataFrame, group_cols: list[str]) -> np.ndarray:
    if not group_cols:
        return np.zeros(len(pdf), dtype=np.int64)
    keys = pdf[group_cols]
    changed = (keys != keys.shift()).any(axis=1).to_numpy()
    if len(changed):
        changed[0] = True
    return np.cumsum(changed) - 1


def _scan_batches(batches, group_cols, value_col, op, inclusive, out_col):
    pid = TaskContext.get().partitionId()
    carry_key, carry_val = None, None
    for pdf in batches:
        if pdf.empty:
            continue
        seg = _segments(pdf, group_cols)
        if value_col is None:
            values = np.ones(len(pdf), dtype=np.int64)
        else:
            raw = pdf[value_col]
            values = raw.fillna(0 if op == "sum" else _SENTINEL).to_numpy(dtype=np.int64)
        series = pd.Series(values)
        if op == "sum":
            running = series.groupby(seg).cumsum().to_numpy()
        else:
            running = series.groupby(seg).cummax().to_numpy()
        first_key = tuple(pdf[group_cols].iloc[0]) if group_cols else ()
        if carry_key is not None and first_key == carry_key:
            head = seg == 0
            if op == "sum":
                running[head] += carry_val
            else:
                running[head] = np.maximum(running[head], carry_val)
        if inclusive:
            local = running
        elif op == "sum":
            local = running - values
        else:
            prev = np.roll(running, 1)
            starts = np.r_[True, seg[1:] != seg[:-1]]
            prev[starts] = _SENTINEL
            if carry_key is not None and first_key == carry_key:
                prev[0] = carry_val
            local = prev
        carry_key = tuple(pdf[group_cols].iloc[-1]) if group_cols else ()
        carry_val = running[-1]
        out = pdf.copy()
        out["_pid"] = pid
        out["_part"] = values
        column = pd.array(np.asarray(local, dtype=np.int64), dtype="Int64")
        if op == "max":
            column[np.asarray(local) == _SENTINEL] = pd.NA
        out[out_col] = column
        yield out


def _sorted_slices(df: DataFrame, order: list, partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order).sortWithinPartitions(*order)


def _before(group_cols: list[str]):
    """A group's earlier slices."""
    window = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
    return window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)


def _broadcast_offsets(offsets: DataFrame) -> DataFrame:
    offsets = cut_lineage(offsets)
    return F.broadcast(offsets) if offsets.count() <= BROADCAST_OFFSET_ROWS else offsets


def number_rows(df: DataFrame, group_cols: list[str], order_cols: list[str], out_col: str = "seq",
                keep: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Number each group's rows 1, 2, ... in order; ``keep`` names the other columns to return (default: all)."""
    keep = df.columns if keep is None else keep
    # The id holds the partition in its upper bits and the row's place there in the lower 33.
    placed = stored(_sorted_slices(df, [*group_cols, *order_cols], partitions)
                    .select(*keep, F.monotonically_increasing_id().alias("_place")))
    pid = F.shiftright("_place", 33)
    slices = placed.groupBy(*group_cols, pid.alias("_pid")).agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    earlier = F.coalesce(F.sum("_rows").over(_before(group_cols)), F.lit(0))
    offsets = _broadcast_offsets(slices.select(*[F.col(c).alias(f"_of_{c}") for c in group_cols], "_pid",
                                               (earlier - F.col("_first") + 1).alias("_offset")))
    same = pid == F.col("_pid")
    for c in group_cols:
        same &= F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return placed.join(offsets, same).select(*keep, (F.col("_place") + F.col("_offset")).alias(out_col))


def prefix_scan(df: DataFrame, group_cols: list[str], order_cols: list, value_col: str | None = None,
                op: str = "sum", out_col: str = "seq", inclusive: bool = True,
                partitions: int | None = None) -> DataFrame:
    """Running ``sum`` (or ``max``) of ``value_col`` per group in order; count rows when None.

    ``value_col`` must be integral (ids, counts, epoch microseconds).  Nulls
    add nothing.  With ``inclusive=False`` each row sees only earlier rows
    (null for a group's first row under ``max``).
    """
    if value_col is None and op == "sum" and inclusive:
        return number_rows(df, group_cols, order_cols, out_col, partitions=partitions)
    ship_library()
    parts = _sorted_slices(df, [*group_cols, *order_cols], partitions)
    schema = T.StructType(df.schema.fields + [
        T.StructField("_pid", T.IntegerType()), T.StructField("_part", T.LongType()),
        T.StructField(out_col, T.LongType())])
    scanned = cut_lineage(parts.mapInPandas(
        lambda it: _scan_batches(it, group_cols, value_col, op, inclusive, out_col), schema))

    agg = F.sum("_part") if op == "sum" else F.max(F.when(F.col("_part") != _SENTINEL, F.col("_part")))
    totals = scanned.groupBy(*group_cols, "_pid").agg(agg.alias("_total"))
    offsets = _broadcast_offsets(totals.select(
        *group_cols, "_pid", (F.sum("_total") if op == "sum" else F.max("_total")).over(_before(group_cols)).alias("_offset")))
    joined = scanned.join(offsets, group_cols + ["_pid"], "left")
    if op == "sum":
        value = F.col(out_col) + F.coalesce(F.col("_offset"), F.lit(0))
    else:
        value = F.greatest(F.col(out_col), F.col("_offset"))
    return joined.withColumn(out_col, value.cast("bigint")).drop("_pid", "_part", "_offset")
