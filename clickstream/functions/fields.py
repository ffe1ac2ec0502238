"""Field splitting, strict number parsing and UTC time arithmetic.

Everything here is a JVM-side expression, so parsing stays inside
whole-stage codegen.  Time arithmetic works on epoch numbers rather than on
the session time zone: a window end or a calendar day is the same whatever
``spark.sql.session.timeZone`` the caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000

# An integer field: optional spaces, an optional sign, ASCII digits, optional spaces.
INTEGER_FIELD = r" *[+-]?[0-9]+ *"
_INTEGER_PATTERN = rf"^{INTEGER_FIELD}\z"
# Any field of a comma-separated line.
TEXT_FIELD = r"[^,]*"

# Log time: day/month/year:hour:minute:second, one or two digits except the year.
_LOG_TIME_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}:[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"


def line_shape(fields: list[str], sep: str = ",") -> str:
    """A pattern for a whole line: these fields in order, then any further fields.

    One match of this pattern validates every field's form at once, which is
    far cheaper than a pattern per field.
    """
    return "(?s)^" + _regex_literal(sep).join(fields) + "(" + _regex_literal(sep) + ".*)?\\z"


def split_fields(line: Column | str, sep: str) -> Column:
    """Split a line at every occurrence of ``sep``; empty fields are kept."""
    col = F.col(line) if isinstance(line, str) else line
    return F.split(col, _regex_literal(sep), -1)


def field(parts: Column, index: int) -> Column:
    """The field at 0-based ``index``; null when the line is too short."""
    return F.get(parts, index)


def integer_field(text: Column, type_name: str = "bigint") -> Column:
    """An integer field already known to have integer form; null when it overflows ``type_name``."""
    return F.trim(text).try_cast(type_name)


def strict_integer(text: Column, type_name: str = "bigint") -> Column:
    """Parse an integer field strictly.

    Accepts optional surrounding spaces, an optional sign and ASCII digits
    that fit ``type_name``; anything else (empty, decimal point, exponent,
    hex, overflow) gives null.
    """
    return F.when(text.rlike(_INTEGER_PATTERN), F.trim(text).try_cast(type_name))


def parse_log_time(text: Column) -> Column:
    """Parse ``d/M/yyyy:H:m:s`` as a UTC timestamp; null unless it is a real time.

    Hour must be 0-23 and minute and second 0-59; the date must exist.
    """
    parts = F.split(text, "[/:]", -1)
    day, month, year, hour, minute, second = [F.get(parts, i).cast("int") for i in range(6)]
    ok = text.rlike(_LOG_TIME_PATTERN) & (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(
        ok, F.try_make_timestamp(year, month, day, hour, minute, second, F.lit("UTC"))
    )


# Largest magnitude of epoch seconds whose microseconds fit a bigint.
MAX_EPOCH_SECONDS = 9_223_372_036_854


def epoch_to_event_time(seconds: Column) -> Column:
    """Epoch seconds to a timestamp; null where no timestamp can hold it."""
    return F.when(seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds))


def event_ms(ts: Column | str) -> Column:
    """A timestamp as epoch milliseconds (truncating sub-millisecond parts)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(col)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def next_utc_midnight_ms(ts: Column | str) -> Column:
    """The first UTC midnight strictly after ``ts``, in epoch milliseconds."""
    return (F.floor(event_ms(ts) / F.lit(MS_PER_DAY)) + 1) * F.lit(MS_PER_DAY)


def format_window_end(end_ms: Column | str) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss.S`` in UTC, e.g. ``2024-03-04 01:00:05.0``."""
    ms = F.col(end_ms) if isinstance(end_ms, str) else end_ms
    day = F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))
    in_day = F.pmod(ms, F.lit(MS_PER_DAY))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("int").cast("string"), 2, "0")

    return F.concat(
        day.cast("string"),
        F.lit(" "),
        two(F.floor(in_day / 3_600_000)),
        F.lit(":"),
        two(F.floor(in_day / 60_000) % 60),
        F.lit(":"),
        two(F.floor(in_day / 1000) % 60),
        F.lit("."),
        F.floor((in_day % 1000) / 100).cast("int").cast("string"),
    )


def _regex_literal(sep: str) -> str:
    special = set(r".^$*+?()[]{}|\/")
    return "".join("\\" + ch if ch in special else ch for ch in sep)
