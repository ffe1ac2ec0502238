"""The daily click cap as a continuous job, with its counters in Spark's state store.

Every user's clicks on an ad on one UTC day have a counter.  A timer frees them
once the day is over by the stream's clock and leaves the day's total in the
output, so a click that comes even later still gets its right number: it is
written without one and numbered from that total when the clicks are read.
A click dated in the future can't move the clock past the present, and where an
early end of a day would come of it, the same rule keeps all numbers right.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from clickstream.functions.fields import utc_day
from clickstream.operators.clicks import CAP_KEYS, DEFAULT_MAX_COUNT
from clickstream.operators.ordered import ordered_positions, seq_block

MS_PER_DAY = 86_400_000
# A day's counters stay this long after midnight.
GRACE_MS = 3_600_000

# The counters of a day are dealt into this many groups.
COUNTER_GROUPS = 256

_COUNTER = ["user_id", "ad_id"]
_DETAILS = ["province", "city"]
_NUMBERED = "seq bigint, user_id bigint, ad_id bigint, daynum bigint, province string, city string, micros bigint, click_no bigint"
_NUMBERED_COLUMNS = [column.split()[0] for column in _NUMBERED.split(", ")]
CAPPED_SCHEMA = "seq bigint, user_id bigint, ad_id bigint, day date, province string, city string, ts timestamp, click_no bigint, status string"


class ClickCounters(StatefulProcessor):
    """Numbers the clicks of each user on each ad on one day, in the order of ``seq``.

    Looks after all counters of one day and group, as most count only a few
    clicks and a call for each would take longer than the counting.  Needs the
    group's rows of a micro-batch at once, so the size of a micro-batch bounds
    its memory.
    """

    def __init__(self, grace_ms: int = GRACE_MS) -> None:
        self._grace_ms = grace_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        # every micro-batch appends what it counted
        self._counted = handle.getListState("counted", "user_ids array<bigint>, ad_ids array<bigint>, clicks array<bigint>")

    def _totals(self) -> pd.DataFrame:
        parts = [pd.DataFrame(dict(zip([*_COUNTER, "total"], part)), dtype="int64") for part in self._counted.get()]
        return pd.concat(parts).groupby(_COUNTER, as_index=False).sum()

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        clicks = pd.concat(list(rows), ignore_index=True).sort_values("seq", ignore_index=True)
        over = (key[0] + 1) * MS_PER_DAY + self._grace_ms
        known = self._counted.exists()
        if not known and over <= timerValues.getCurrentWatermarkInMs():
            yield clicks.assign(click_no=pd.array([pd.NA] * len(clicks), "Int64"))[_NUMBERED_COLUMNS]
            return
        counters = clicks.groupby(_COUNTER)
        click_no = counters.cumcount() + 1
        if known:
            click_no += clicks[_COUNTER].merge(self._totals(), "left", _COUNTER)["total"].fillna(0).astype("int64")
        else:
            self._handle.registerTimer(over)
        fresh = counters.size().reset_index(name="total")
        self._counted.appendList([tuple(fresh[column].tolist() for column in fresh)])
        yield clicks.assign(click_no=click_no.astype("Int64"))[_NUMBERED_COLUMNS]

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        totals = self._totals().rename(columns={"total": "click_no"})
        self._counted.clear()
        nothing = pd.array([pd.NA] * len(totals), "Int64")
        yield totals.assign(seq=nothing, daynum=key[0], province=None, city=None, micros=nothing)[_NUMBERED_COLUMNS]

    def close(self) -> None:
        pass


def _status(max_count: int) -> Column:
    return (
        F.when(F.col("seq").isNull(), "total")
        .when(F.col("click_no").isNull(), "late")
        .when(F.col("click_no") <= max_count, "pass")
        .when(F.col("click_no") == max_count + 1, "warn")
        .otherwise("drop")
    )


def capped_stream(clicks: DataFrame, max_count: int = DEFAULT_MAX_COUNT, grace_ms: int = GRACE_MS) -> DataFrame:
    """Number a stream of clicks that arrive in the order of ``seq``: columns of ``CAPPED_SCHEMA``.

    ``status`` is ``pass``, ``warn`` for the first click over the cap, ``drop``
    for those after it, ``late`` for clicks that still need a number, and
    ``total`` for the number of clicks of a day whose counter was freed.  Write
    it with one folder per status, and read it with :func:`capped_clicks`.  The
    state store must be RocksDB (:func:`~clickstream.streaming.stateful.rocksdb_state`).
    """
    clock = F.least(F.col("ts"), F.current_timestamp())
    timed = clicks.withColumn("clock", clock).withWatermark("clock", "0 seconds")
    # without the clock among the columns Spark drops no row for being late
    keyed = timed.select("seq", "user_id", "ad_id", F.unix_date(utc_day("ts")).cast("long").alias("daynum"), *_DETAILS, F.unix_micros("ts").alias("micros"))
    keyed = keyed.withColumn("counter_group", F.pmod(F.hash(*_COUNTER), F.lit(COUNTER_GROUPS)))
    numbered = keyed.groupBy("daynum", "counter_group").transformWithStateInPandas(ClickCounters(grace_ms), _NUMBERED, "append", "eventTime")
    day, ts = F.date_from_unix_date(F.col("daynum").cast("int")), F.timestamp_micros("micros")
    return numbered.select("seq", "user_id", "ad_id", day.alias("day"), *_DETAILS, ts.alias("ts"), "click_no", _status(max_count).alias("status"))


def settled(batch: DataFrame, written: DataFrame, max_count: int = DEFAULT_MAX_COUNT) -> DataFrame:
    """The clicks of a micro-batch read from the table ``written``, late ones with their number."""
    late = capped_clicks(written, max_count).join(batch.where("status = 'late'").select("seq"), "seq", "left_semi")
    return batch.where("status IN ('pass', 'warn', 'drop')").unionByName(late.select(*batch.columns))


def capped_clicks(written: DataFrame, max_count: int = DEFAULT_MAX_COUNT) -> DataFrame:
    """Every click that :func:`capped_stream` wrote, once, with its number and ``pass``, ``warn`` or ``drop``."""
    late = ordered_positions(written.where("status = 'late'").drop("click_no"), CAP_KEYS, ["seq"], seq_block("seq"), position="_place")
    totals = written.where("status = 'total'").select(*CAP_KEYS, F.col("click_no").alias("_total"))
    late = late.join(totals, CAP_KEYS, "left").withColumn("click_no", F.coalesce("_total", F.lit(0)) + F.col("_place"))
    late = late.withColumn("status", _status(max_count)).select(*written.columns)
    return written.where("status IN ('pass', 'warn', 'drop')").unionByName(late)
