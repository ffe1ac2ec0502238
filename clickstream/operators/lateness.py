"""Watermarks, lateness labels and disorder, computed in arrival order.

A bounded-disorder watermark after a row is the largest event time seen so
far minus the delay.  This is the strictest form of the rule -- a watermark
advanced after every row -- so a row labelled on time here is on time under
any periodic watermark too.  The running maximum over ``seq`` is global, so
it is computed in two levels (``seq`` blocks, then a prefix over block
maxima; see :func:`clickstream.operators.ordered.running_max`).

For a window ending at ``E`` (ms) and a row whose preceding watermark is
``wm``: the row is on time if there is no ``wm`` or ``wm < E - 1``,
accepted late if ``wm < E - 1 + lateness``, and dropped otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstream.operators.ordered import DEFAULT_SEQ_BLOCK, running_max, seq_block


def with_prior_max(df: DataFrame, value: str, out: str, seq_width: int = DEFAULT_SEQ_BLOCK, inclusive: bool = False) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows with smaller ``seq`` (or up to it)."""
    return running_max(df, value, out, order="seq", inclusive=inclusive, block=seq_block("seq", seq_width))


def watermark_trace(records: DataFrame, delay_ms: int = 500) -> DataFrame:
    """``seq, event_ms, watermark`` after every row, in arrival order."""
    ms = records.select("seq", F.unix_millis("ts").alias("event_ms"))
    traced = with_prior_max(ms, "event_ms", "_max", inclusive=True)
    return traced.select("seq", "event_ms", (F.col("_max") - F.lit(delay_ms)).alias("watermark"))


def with_watermark_before(records: DataFrame, delay_ms: int, out: str = "wm") -> DataFrame:
    """Add ``event_ms`` and ``out``: the watermark just before each row arrived (null for the first)."""
    ms = records.withColumn("event_ms", F.unix_millis("ts"))
    return with_prior_max(ms, "event_ms", "_prior").withColumn(out, F.col("_prior") - F.lit(delay_ms)).drop("_prior")


def first_kept_window(wm: Column, lateness_ms: int, slide_ms: int) -> Column:
    """Smallest window end index ``b`` (end ``b * slide``) a row with watermark ``wm`` still counts in.

    A row is kept for end ``E`` unless ``wm >= E - 1 + lateness``, i.e. for
    ``E > wm + 1 - lateness``.  Null ``wm`` keeps every window.
    """
    return F.when(wm.isNotNull(), F.floor((wm + F.lit(1 - lateness_ms)) / F.lit(slide_ms)) + 1)


def window_lateness_labels(
    rows: DataFrame,
    size_ms: int,
    slide_ms: int,
    lateness_ms: int,
) -> DataFrame:
    """``seq, window_end, label`` for every (row, window) that is not on time.

    ``rows`` carries ``seq``, ``event_ms`` and ``wm``.  Only rows whose
    watermark already passed their first window are expanded.
    """
    first_b = F.floor(F.col("event_ms") / slide_ms) + 1
    last_b = F.floor((F.col("event_ms") + size_ms) / slide_ms)
    late_rows = rows.where(F.col("wm").isNotNull() & (F.col("wm") >= first_b * slide_ms - 1))
    exploded = late_rows.select(
        "seq", "wm", F.explode(F.sequence(first_b, last_b)).alias("_b")
    ).withColumn("window_end", F.col("_b") * F.lit(slide_ms))
    label = F.when(F.col("wm") < F.col("window_end") - 1 + lateness_ms, "late_accepted").otherwise("dropped")
    return exploded.where(F.col("wm") >= F.col("window_end") - 1).select("seq", "window_end", label.alias("label"))


def rows_behind(records: DataFrame, min_behind_seconds: int, extra: list[str]) -> DataFrame:
    """Rows whose event time is at least ``min_behind_seconds`` before the largest earlier one.

    Returns ``seq, extra..., ts, behind`` with ``behind`` in whole seconds.
    """
    secs = records.withColumn("_secs", F.unix_seconds("ts"))
    prior = with_prior_max(secs, "_secs", "_prior")
    behind = F.col("_prior") - F.col("_secs")
    return prior.where(behind >= min_behind_seconds).select("seq", *extra, "ts", behind.alias("behind"))


def disorder_profile(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Per source: valid rows and how many lag the running maximum by 0+, 1, 3, 60 and 3600 s."""
    frames = []
    for name, records in sources.items():
        secs = records.select("seq", F.unix_seconds("ts").alias("_secs")).withColumn("source", F.lit(name))
        frames.append(secs)
    allrows = frames[0]
    for f in frames[1:]:
        allrows = allrows.unionByName(f)
    prior = running_max(allrows, "_secs", "_prior", order="seq", partition=["source"], block=seq_block("seq"))
    lag = F.greatest(F.coalesce(F.col("_prior") - F.col("_secs"), F.lit(0)), F.lit(0))
    profiled = prior.withColumn("_lag", lag)
    return profiled.groupBy("source").agg(
        F.count(F.lit(1)).alias("valid"),
        F.count(F.when(F.col("_lag") > 0, 1)).alias("behind_0s"),
        F.count(F.when(F.col("_lag") >= 1, 1)).alias("behind_1s"),
        F.count(F.when(F.col("_lag") >= 3, 1)).alias("behind_3s"),
        F.count(F.when(F.col("_lag") >= 60, 1)).alias("behind_60s"),
        F.count(F.when(F.col("_lag") >= 3600, 1)).alias("behind_3600s"),
        F.max("_lag").cast("bigint").alias("max_lag"),
    )
