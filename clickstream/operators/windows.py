"""Event-time windows: tumbling and sliding counts.

Windows are half-open ``[end - size, end)`` with ends on multiples of the
slide since the epoch.  Window ends are returned as epoch milliseconds.

Sliding counts use *change points* rather than one row per (event, window).
An event at time ``t`` lies in the windows with end index ``b`` (end =
``b * slide``) from ``floor(t / slide) + 1`` up to ``floor((t + size) /
slide)``, a contiguous interval.  So the rows are first pre-aggregated per
(key, interval) -- at most one row per key and slide-sized pane -- and each
interval becomes two deltas: ``+count`` where it starts and ``-count`` where
it ends.  A running sum of the deltas in end-index order is the window
count; it is constant between consecutive change points, so each run is
expanded straight into the window ends it covers.  The work is proportional
to the output, not to events x overlaps (720 overlaps for a 60 min / 5 s
window).  Expanding per event and aggregating again would generate and
shuffle 720 rows per pane first.

The running sum is taken per (key, chunk) where a chunk is ``chunk``
consecutive window ends; an interval that crosses into the next chunk
carries its count to that chunk's first end.  A hot key is therefore split
into many bounded groups instead of one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DEFAULT_CHUNK = 4096


def tumbling_end(ms: Column | str, size_ms: int) -> Column:
    """End of the tumbling window (epoch ms) holding a time in epoch ms."""
    col = F.col(ms) if isinstance(ms, str) else ms
    return (F.floor(col / F.lit(size_ms)) + 1) * F.lit(size_ms)


def first_window_index(ms: Column, slide_ms: int) -> Column:
    """Index of the first window end after ``ms``."""
    return F.floor(ms / F.lit(slide_ms)) + 1


def end_window_index(ms: Column, size_ms: int, slide_ms: int) -> Column:
    """One past the index of the last window end holding ``ms``."""
    return F.floor((ms + F.lit(size_ms)) / F.lit(slide_ms)) + 1


def interval_runs(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    weight: str,
    max_len: int,
    chunk: int = DEFAULT_CHUNK,
    out: str = "cnt",
    partitions: int | None = None,
) -> DataFrame:
    """Per key, the runs of indexes over which the summed ``weight`` of intervals stays the same.

    Returns ``keys..., run_chunk, run_start, run_end, out`` with ``run_end``
    exclusive and a positive sum; no run crosses into another chunk.
    ``max_len`` bounds ``end - start``.  Change points shrink very much when
    they are shipped, so partitions that Spark joins by their size in transit
    take many times that much memory to sort; ``partitions`` sets their number.
    """
    keys = list(keys)
    C = max(int(chunk), int(max_len))
    s, e, w = F.col(start), F.col(end), F.col(weight)
    first_chunk = F.floor(s / C)
    last_chunk = F.floor((e - 1) / C)
    deltas = F.array(
        F.struct(s.alias("b"), w.alias("d")),
        # carry into the next chunk when the interval crosses its start
        F.when(last_chunk > first_chunk, F.struct((last_chunk * C).alias("b"), w.alias("d"))),
        # leave, in the chunk where the interval was last active
        F.when(F.floor(e / C) == last_chunk, F.struct(e.alias("b"), (-w).alias("d"))),
    )
    events = (
        intervals.where(e > s)
        .select(*keys, F.explode(deltas).alias("ev"))
        .where(F.col("ev").isNotNull())
        .select(*keys, F.col("ev.b").alias("b"), F.col("ev.d").alias("d"))
        .withColumn("_chunk", F.floor(F.col("b") / C))
    )
    if partitions:
        events = events.repartition(partitions, *keys, "_chunk")
    w_chunk = Window.partitionBy(*keys, "_chunk").orderBy("b")
    running = events.select(
        *keys,
        "b",
        "_chunk",
        F.sum("d").over(w_chunk.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("_level"),
        F.coalesce(F.lead("b").over(w_chunk), (F.col("_chunk") + 1) * C).alias("_next"),
    )
    return running.where((F.col("_next") > F.col("b")) & (F.col("_level") > 0)).select(
        *keys,
        F.col("_chunk").alias("run_chunk"),
        F.col("b").alias("run_start"),
        F.col("_next").alias("run_end"),
        F.col("_level").alias(out),
    )


def sliding_window_runs(
    df: DataFrame,
    keys: Sequence[str],
    ms_col: str,
    size_ms: int,
    slide_ms: int,
    *,
    first_index: str | None = None,
    chunk: int = DEFAULT_CHUNK,
    out: str = "cnt",
    partitions: int | None = None,
) -> DataFrame:
    """Rows per key in sliding windows, one row per run of windows with the same count.

    Columns and ``partitions`` as in :func:`interval_runs`; a window's index is its end divided
    by ``slide_ms``.
    """
    keys = list(keys)
    ms = F.col(ms_col)
    s = first_window_index(ms, slide_ms)
    if first_index is not None:
        s = F.greatest(s, F.col(first_index))
    e = end_window_index(ms, size_ms, slide_ms)
    intervals = df.groupBy(*keys, s.alias("_s"), e.alias("_e")).agg(F.count(F.lit(1)).alias("_w"))
    max_len = -(-size_ms // slide_ms)
    return interval_runs(intervals, keys, "_s", "_e", "_w", max_len, chunk, out, partitions)


def runs_by_block(runs: DataFrame, keys: Sequence[str], size: int, out: str = "cnt") -> DataFrame:
    """Cut runs where a block of ``size`` neighbouring windows ends: ``_block, keys..., run_chunk, run_start, run_end, out``."""
    blocks = F.sequence(F.floor(F.col("run_start") / size), F.floor((F.col("run_end") - 1) / size))
    return runs.withColumn("_block", F.explode(blocks)).select(
        "_block",
        *keys,
        "run_chunk",
        F.greatest("run_start", F.col("_block") * size).alias("run_start"),
        F.least("run_end", (F.col("_block") + 1) * size).alias("run_end"),
        out,
    )


def expanded_runs(runs: DataFrame, keys: Sequence[str], slide_ms: int, out: str = "cnt") -> DataFrame:
    """One row per window of each run: ``window_end, keys..., out``."""
    index = F.explode(F.sequence(F.col("run_start"), F.col("run_end") - 1)).alias("_index")
    return runs.select(*keys, out, index).select((F.col("_index") * F.lit(slide_ms)).alias("window_end"), *keys, out)


def sliding_window_counts(
    df: DataFrame,
    keys: Sequence[str],
    ms_col: str,
    size_ms: int,
    slide_ms: int,
    *,
    first_index: str | None = None,
    chunk: int = DEFAULT_CHUNK,
    out: str = "cnt",
) -> DataFrame:
    """Rows per key in every sliding window: ``keys..., window_end, out``.

    ``first_index`` optionally names a column with the first window index
    the row may still count in (later windows only); used for lateness.
    """
    runs = sliding_window_runs(df, keys, ms_col, size_ms, slide_ms, first_index=first_index, chunk=chunk, out=out)
    return expanded_runs(runs, keys, slide_ms, out)


def tumbling_window_counts(df: DataFrame, keys: Sequence[str], ms_col: str, size_ms: int, out: str = "cnt") -> DataFrame:
    """Rows per key in every tumbling window: ``window_end, keys..., out``."""
    return df.groupBy(tumbling_end(ms_col, size_ms).alias("window_end"), *keys).agg(
        F.count(F.lit(1)).alias(out)
    )
