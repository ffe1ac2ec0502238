"""Unique visitors per tumbling window: exact, bitmap-based, running and approximate.

Every operator takes page-view rows with ``seq``, ``user_id`` and ``ts`` and
groups by the window end first; no operator sends a whole window to one task
(see the notes on each).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstream.functions.bloom import BITMAP_BITS, bloom_offset
from clickstream.operators.ordered import ordered_positions, time_block
from clickstream.operators.windows import HOUR_MS, tumbling_end


def _with_window(views: DataFrame, size_ms: int) -> DataFrame:
    return views.withColumn("window_end", tumbling_end(F.unix_millis("ts"), size_ms))


def exact_distinct_count(views: DataFrame, size_ms: int = HOUR_MS, id_col: str = "user_id", out: str = "uv") -> DataFrame:
    """Distinct ids per tumbling window: ``window_end, uv``.

    Planned as a distinct on ``(window, id)`` (partial aggregate, shuffle on
    both columns) and then a count per window, so a busy hour is spread over
    all tasks.
    """
    return (
        _with_window(views, size_ms)
        .groupBy("window_end")
        .agg(F.count_distinct(id_col).alias(out))
    )


def with_offsets(views: DataFrame, id_col: str = "user_id", bits: int = BITMAP_BITS) -> DataFrame:
    return views.withColumn("offset", bloom_offset(F.col(id_col), bits))


def bloom_distinct_count(views: DataFrame, size_ms: int = HOUR_MS, bits: int = BITMAP_BITS, out: str = "uv") -> DataFrame:
    """Set bits of the visitor bitmap per window: ``window_end, uv``.

    The bitmap is built with Spark's bitmap aggregates, one 32 Kibit chunk
    per (window, bucket), so no task holds the full 2^29-bit map; the counts
    of the chunks are summed per window.  Colliding users set the same bit
    and count once.
    """
    offsets = with_offsets(_with_window(views, size_ms), bits=bits)
    chunks = offsets.groupBy("window_end", F.bitmap_bucket_number("offset").alias("_bucket")).agg(
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("offset"))).alias("_bits")
    )
    return chunks.groupBy("window_end").agg(F.sum("_bits").cast("bigint").alias(out))


def collision_report(views: DataFrame, size_ms: int = HOUR_MS, bits: int = BITMAP_BITS) -> DataFrame:
    """Exact against bitmap visitors per window, with the users that share a bit."""
    users = _with_window(views, size_ms).select("window_end", "user_id").distinct()
    per_bit = with_offsets(users, bits=bits).groupBy("window_end", "offset").agg(F.count(F.lit(1)).alias("_users"))
    return per_bit.groupBy("window_end").agg(
        F.sum("_users").cast("bigint").alias("exact_uv"),
        F.count(F.lit(1)).cast("bigint").alias("bloom_uv"),
        (F.sum("_users") - F.count(F.lit(1))).cast("bigint").alias("lost"),
        F.coalesce(F.sum(F.when(F.col("_users") > 1, F.col("_users"))), F.lit(0)).cast("bigint").alias("colliding_users"),
    )


def running_distinct_count(
    views: DataFrame,
    size_ms: int = HOUR_MS,
    id_col: str = "user_id",
    out: str = "uv",
    block_seconds: int = 60,
) -> DataFrame:
    """After every row, the distinct ids so far in its window: ``seq, window_end, uv``.

    Rows of a window are taken by ``(ts, seq)``.  The first row of each
    (window, id) is found with a ``min`` aggregate and marked with an
    equi-join on the unique ``seq``; the running count of marks is then
    computed in two levels (time blocks of ``block_seconds``), so neither a
    busy window nor a frequent visitor lands in one task.
    """
    rows = _with_window(views, size_ms).select("seq", "window_end", id_col, "ts")
    firsts = rows.groupBy("window_end", id_col).agg(F.min(F.struct("ts", "seq")).alias("_first")).select(
        F.col("_first.seq").alias("seq"), F.lit(True).alias("_is_first")
    )
    marked = rows.join(firsts, "seq", "left")
    counted = ordered_positions(
        marked,
        ["window_end"],
        ["ts", "seq"],
        time_block("ts", block_seconds),
        position=None,
        counters={out: F.col("_is_first")},
    )
    return counted.select("seq", "window_end", F.col(out).cast("bigint").alias(out))


def running_bloom_count(views: DataFrame, size_ms: int = HOUR_MS, bits: int = BITMAP_BITS, out: str = "uv") -> DataFrame:
    """After every row, the set bits so far in its window's bitmap: ``seq, window_end, uv``."""
    return running_distinct_count(with_offsets(views, bits=bits), size_ms, id_col="offset", out=out)


def approx_distinct_count(views: DataFrame, size_ms: int = HOUR_MS, rsd: float = 0.01, out: str = "uv_estimate") -> DataFrame:
    """HyperLogLog++ estimate of distinct users per window.

    The sketch is mergeable and hash based, so the estimate depends only on
    the set of ids, not on row order or partitioning.  At ``rsd=0.01`` the
    relative standard error is 1%, well inside a 10% bound.
    """
    return _with_window(views, size_ms).groupBy("window_end").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias(out)
    )


def distinct_offsets(records: DataFrame, bits: int = BITMAP_BITS) -> DataFrame:
    """Each distinct user id with its bitmap offset."""
    return with_offsets(records.select("user_id").distinct(), bits=bits)


def upsert_window_counts(store: DataFrame, fresh: DataFrame, key: str = "window_end", value: str = "uv") -> DataFrame:
    """Merge fresh absolute counts into a store: a fresh value replaces the stored one.

    A full outer join on the key; merging the result with the same fresh
    counts again returns it unchanged.
    """
    s = store.select(F.col(key), F.col(value).alias("_stored"))
    f = fresh.select(F.col(key), F.col(value).alias("_fresh"))
    return s.join(f, key, "full_outer").select(key, F.coalesce("_fresh", "_stored").cast("bigint").alias(value))
