"""Raw inputs to typed records, with every unparseable row set aside.

Each parser is a single projection over the raw column, so it runs in one
codegen stage next to the Parquet scan and costs no shuffle.  It returns a
:class:`Parsed` pair of the same plan filtered two ways: ``valid`` holds the
typed records, ``rejects`` the rows that did not parse (``seq`` and the raw
text).  With ``strict=True`` the first bad row fails the job instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstream.functions.fields import (
    INTEGER_FIELD as INT,
    TEXT_FIELD as TEXT,
    epoch_to_event_time,
    field,
    integer_field,
    line_shape,
    parse_log_time,
    split_fields,
)

# Line shapes: integer fields where the record has numbers, then any extra fields.
BEHAVIOR_SHAPE = line_shape([INT, INT, INT, TEXT, INT])
CLICK_SHAPE = line_shape([INT, INT, TEXT, TEXT, INT])
LOGIN_SHAPE = line_shape([INT, TEXT, TEXT, INT])

BEHAVIOR_COLUMNS = ["seq", "user_id", "item_id", "category_id", "behavior", "ts"]
ACCESS_COLUMNS = ["seq", "ip", "user_id", "ts", "method", "url"]
CLICK_COLUMNS = ["seq", "user_id", "ad_id", "province", "city", "ts"]
LOGIN_COLUMNS = ["seq", "user_id", "ip", "event_type", "ts"]


@dataclass(frozen=True)
class Parsed:
    """Typed rows and rejected rows of one raw input."""

    valid: DataFrame
    rejects: DataFrame
    tagged: DataFrame  # every row with ``_ok`` telling whether it parsed


def _split(tagged: DataFrame, ok: Column, columns: list[str], raw: str, strict: bool, what: str) -> Parsed:
    tagged = tagged.withColumn("_ok", F.coalesce(ok, F.lit(False))).drop("_shape")
    if strict:
        tagged = tagged.withColumn(
            "_ok",
            F.when(F.col("_ok"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit(f"malformed {what} at seq "), F.col("seq").cast("string")))
            ),
        )
    valid = tagged.where(F.col("_ok")).select(*columns)
    rejects = tagged.where(~F.col("_ok")).select("seq", F.col(raw).alias(raw))
    return Parsed(valid, rejects, tagged)


def parse_user_behavior(msgs: DataFrame, value_col: str = "value", strict: bool = False) -> Parsed:
    """Decode ``userId,itemId,categoryId,behavior,epochSeconds`` message values.

    Needs at least five comma-separated fields; later fields are ignored.
    The behaviour text is kept exactly as written.  Null or empty values are
    rejected.
    """
    parts = split_fields(F.col(value_col), ",")
    tagged = msgs.select(
        "seq",
        F.col(value_col),
        F.col(value_col).rlike(BEHAVIOR_SHAPE).alias("_shape"),
        integer_field(field(parts, 0)).alias("user_id"),
        integer_field(field(parts, 1)).alias("item_id"),
        integer_field(field(parts, 2), "int").alias("category_id"),
        field(parts, 3).alias("behavior"),
        integer_field(field(parts, 4)).alias("_secs"),
    ).withColumn("ts", epoch_to_event_time(F.col("_secs")))
    ok = (
        F.col("_shape")
        & F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & F.col("category_id").isNotNull()
        & F.col("ts").isNotNull()
    )
    return _split(tagged, ok, BEHAVIOR_COLUMNS, value_col, strict, "behaviour message")


def parse_access_log(lines: DataFrame, line_col: str = "line", strict: bool = False) -> Parsed:
    """Parse ``ip - - d/M/yyyy:H:m:s zone METHOD url ...`` access log lines.

    Fields are separated by single spaces (doubled spaces make empty
    fields; tabs are not separators) and at least seven are needed.  The
    time is read as UTC and the zone field is ignored.  ``user_id`` is the
    text ``'null'``, as the log carries no user.
    """
    parts = split_fields(F.col(line_col), " ")
    tagged = lines.select(
        "seq",
        F.col(line_col),
        field(parts, 0).alias("ip"),
        F.lit("null").alias("user_id"),
        parse_log_time(field(parts, 3)).alias("ts"),
        field(parts, 5).alias("method"),
        field(parts, 6).alias("url"),
    )
    ok = F.col(line_col).isNotNull() & (F.size(parts) >= 7) & F.col("ts").isNotNull()
    return _split(tagged, ok, ACCESS_COLUMNS, line_col, strict, "access log line")


def parse_ad_clicks(lines: DataFrame, line_col: str = "line", strict: bool = False) -> Parsed:
    """Parse ``userId,adId,province,city,epochSeconds`` click lines.

    Province and city are kept exactly as written; fields after the fifth
    are ignored.
    """
    parts = split_fields(F.col(line_col), ",")
    tagged = lines.select(
        "seq",
        F.col(line_col),
        F.col(line_col).rlike(CLICK_SHAPE).alias("_shape"),
        integer_field(field(parts, 0)).alias("user_id"),
        integer_field(field(parts, 1)).alias("ad_id"),
        field(parts, 2).alias("province"),
        field(parts, 3).alias("city"),
        integer_field(field(parts, 4)).alias("_secs"),
    ).withColumn("ts", epoch_to_event_time(F.col("_secs")))
    ok = (
        F.col("_shape")
        & F.col("user_id").isNotNull()
        & F.col("ad_id").isNotNull()
        & F.col("ts").isNotNull()
    )
    return _split(tagged, ok, CLICK_COLUMNS, line_col, strict, "ad click line")


def parse_logins(lines: DataFrame, line_col: str = "line", strict: bool = False) -> Parsed:
    """Parse ``userId,ip,eventType,epochSeconds`` login lines.

    The address and event type are kept exactly as written; fields after
    the fourth are ignored.
    """
    parts = split_fields(F.col(line_col), ",")
    tagged = lines.select(
        "seq",
        F.col(line_col),
        F.col(line_col).rlike(LOGIN_SHAPE).alias("_shape"),
        integer_field(field(parts, 0)).alias("user_id"),
        field(parts, 1).alias("ip"),
        field(parts, 2).alias("event_type"),
        integer_field(field(parts, 3)).alias("_secs"),
    ).withColumn("ts", epoch_to_event_time(F.col("_secs")))
    ok = (
        F.col("_shape")
        & F.col("user_id").isNotNull()
        & F.col("ts").isNotNull()
    )
    return _split(tagged, ok, LOGIN_COLUMNS, line_col, strict, "login line")
