"""The daily click cap: number clicks per (user, ad, UTC day) and label them.

A click passes while it is among the first ``max_count`` of its group that
day, ordered by ``(ts, seq)``; click ``max_count + 1`` raises the group's
warning and it and all later clicks are dropped.  Groups restart at every
UTC midnight and per ad.  A bot clicking one ad all day is one huge group,
so the numbering uses :func:`ordered_positions` (time blocks) rather than a
window over the whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstream.functions.fields import utc_day
from clickstream.functions.text import click_warning
from clickstream.operators.ordered import ordered_positions, time_block

DEFAULT_MAX_COUNT = 100
CAP_KEYS = ["user_id", "ad_id", "day"]


def label_clicks(
    clicks: DataFrame,
    max_count: int = DEFAULT_MAX_COUNT,
    *,
    day_col: str | None = None,
    block_seconds: int = 60,
) -> DataFrame:
    """Add ``day``, ``click_no`` and ``status`` ('pass', 'warn', 'drop') to every click.

    ``day_col`` names an existing day column to cap by instead of the UTC
    day of ``ts`` (for example the ingestion day).
    """
    df = clicks.withColumn("day", F.col(day_col) if day_col else utc_day("ts"))
    numbered = ordered_positions(df, CAP_KEYS, ["ts", "seq"], time_block("ts", block_seconds), position="click_no")
    status = (
        F.when(F.col("click_no") <= max_count, "pass")
        .when(F.col("click_no") == max_count + 1, "warn")
        .otherwise("drop")
    )
    return numbered.withColumn("click_no", F.col("click_no").cast("bigint")).withColumn("status", status)


def passed_clicks(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("status") == "pass")


def blacklist_warnings(labelled: DataFrame, max_count: int = DEFAULT_MAX_COUNT) -> DataFrame:
    """One warning per group over the cap: ``user_id, ad_id, day, seq, msg``."""
    return labelled.where(F.col("status") == "warn").select(
        "user_id", "ad_id", "day", "seq", click_warning(max_count).alias("msg")
    )


def daily_summary(labelled: DataFrame) -> DataFrame:
    """Per day: clicks in, passed, dropped (warning clicks included) and warned groups."""
    return labelled.groupBy("day").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count(F.when(F.col("status") == "pass", 1)).alias("passed"),
        F.count(F.when(F.col("status") != "pass", 1)).alias("dropped"),
        F.count(F.when(F.col("status") == "warn", 1)).alias("warnings"),
    )


def province_daily(labelled: DataFrame) -> DataFrame:
    """Per day and province: clicks, passed and dropped."""
    return labelled.groupBy("day", "province").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count(F.when(F.col("status") == "pass", 1)).alias("passed"),
        F.count(F.when(F.col("status") != "pass", 1)).alias("dropped"),
    )
