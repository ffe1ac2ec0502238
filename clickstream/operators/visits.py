"""What happened before an event of the same user: visits, and the view or click that led to a purchase.

All of it rests on the latest earlier row, which :func:`running_max` carries
from one block of time to the next.  A user who is active all week is spread
over many tasks, and no pairs of one user's rows are formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstream.operators.ordered import running_max, time_block

BLOCK_SECONDS = 3600
IDLE_SECONDS = 1800


def latest_before(rows: DataFrame, value: Column, out: str, partition: list[str], inclusive: bool = False) -> DataFrame:
    """Add ``out``: the largest ``value`` among earlier rows of the partition, by ``ts``, then ``seq``."""
    placed = rows.withColumn("_at", F.struct("ts", "seq")).withColumn("_value", value)
    found = running_max(placed, "_value", out, order="_at", partition=partition, inclusive=inclusive, block=time_block("ts", BLOCK_SECONDS))
    return found.drop("_at", "_value")


def user_sessions(events: DataFrame, idle_seconds: int = IDLE_SECONDS, purchase: str = "buy") -> DataFrame:
    """Each user's visits: a new one begins after more than ``idle_seconds`` without an event.

    ``user_id, session_start, session_end, events, items, buys``: ``items``
    are distinct, ``buys`` are events with the behaviour ``purchase``.
    """
    last = latest_before(events, F.col("ts"), "last_ts", ["user_id"])
    idle = F.unix_seconds("ts") - F.unix_seconds("last_ts")
    begins = F.when(F.col("last_ts").isNull() | (idle > idle_seconds), F.col("ts"))
    placed = latest_before(last, begins, "session_start", ["user_id"], inclusive=True)
    return placed.groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("item_id").alias("items"),
        F.count_if(F.col("behavior") == purchase).alias("buys"),
    )


def attributed_purchases(events: DataFrame, purchase: str = "buy", view: str = "pv") -> DataFrame:
    """Every purchase with its buyer's latest earlier view of the item: ``seq, user_id, item_id, view_seq, seconds``.

    Views of items that a user never buys are left out before anything is
    sorted.  Without an earlier view the last two columns are null.
    """
    pair = ["user_id", "item_id"]
    bought = events.where(F.col("behavior") == purchase).select(*pair).distinct()
    views = events.where(F.col("behavior") == view).join(bought, pair, "left_semi")
    rows = events.where(F.col("behavior") == purchase).unionByName(views)
    found = latest_before(rows, F.when(F.col("behavior") == view, F.struct("ts", "seq")), "view", pair)
    return found.where(F.col("behavior") == purchase).select(
        "seq", *pair, F.col("view.seq").alias("view_seq"), (F.unix_seconds("ts") - F.unix_seconds("view.ts")).alias("seconds")
    )
