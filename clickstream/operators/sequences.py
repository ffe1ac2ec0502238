"""Event-sequence patterns per user, as joins on event positions.

Spark has no ``MATCH_RECOGNIZE``.  Every pattern here is expressed over
three running numbers per user, in ``(ts, seq)`` order: ``pos`` (the
event's position), ``nf`` (fails so far) and ``ns`` (successes so far).
They are computed in two levels by :func:`ordered_positions`, so an account
under attack -- a large share of all rows -- is never one task.  Each step
of a pattern is then an equi-join on a unique ``(user_id, number)`` key:

* the very next event is the one at ``pos + 1`` (``next``, ``notNext``);
* the next fail is the one with ``nf + 1`` (``followedBy``);
* the n-th later success is the one with ``ns + n`` (``times``);
* n adjacent fails starting at a fail are the fail ``n - 1`` places on
  whose ``nf`` also grew by ``n - 1`` (``consecutive``).

Unique join keys mean no skewed join partitions.  Matches may overlap, as
no skip strategy is applied.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstream.functions.text import LOGIN_WARNING
from clickstream.operators.ordered import ordered_positions, running_max, seq_block, time_block

FAIL = "fail"
SUCCESS = "success"
# Events of a user that are searched together for the start of a run.
RUN_BLOCK = 4096


def is_fail(col: str = "event_type") -> Column:
    return F.col(col) == F.lit(FAIL)


def is_success(col: str = "event_type") -> Column:
    return F.col(col) == F.lit(SUCCESS)


def sequence_positions(logins: DataFrame, block_seconds: int = 60, persist: bool = True) -> DataFrame:
    """Add ``pos``, ``nf``, ``ns`` and ``fail`` to each login (per user, by ``(ts, seq)``)."""
    df = logins.withColumn("fail", F.coalesce(is_fail(), F.lit(False)))
    events = ordered_positions(
        df,
        ["user_id"],
        ["ts", "seq"],
        time_block("ts", block_seconds),
        position="pos",
        counters={"nf": F.col("fail"), "ns": is_success()},
    )
    # every pattern joins the numbered events with themselves several times
    return events.persist(StorageLevel.MEMORY_AND_DISK) if persist else events


def _side(events: DataFrame, prefix: str, cols: list[str]) -> DataFrame:
    return events.select("user_id", *[F.col(c).alias(f"{prefix}{c}") for c in cols])


_EVENT_COLS = ["seq", "ts", "pos", "nf", "ns", "fail", "event_type"]


def consecutive_fails(events: DataFrame, n: int = 3) -> DataFrame:
    """Runs of ``n`` strictly adjacent fails, overlapping: one row per first fail.

    Columns: ``user_id, first_seq, last_seq, first_fail_time, last_fail_time``.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    fails = events.where("fail")
    a = _side(fails, "a_", _EVENT_COLS)
    b = _side(fails, "b_", _EVENT_COLS)
    cond = [
        a.user_id == b.user_id,
        b.b_pos == a.a_pos + (n - 1),
        b.b_nf == a.a_nf + (n - 1),
    ]
    return a.join(b, cond).select(
        a.user_id,
        F.col("a_seq").alias("first_seq"),
        F.col("b_seq").alias("last_seq"),
        F.unix_seconds("a_ts").alias("first_fail_time"),
        F.unix_seconds("b_ts").alias("last_fail_time"),
    )


def _adjacent_pairs(events: DataFrame) -> DataFrame:
    """Adjacent fails A, B with B's numbers kept for further steps."""
    fails = events.where("fail")
    a = _side(fails, "a_", _EVENT_COLS)
    b = _side(fails, "b_", _EVENT_COLS)
    b = b.withColumnRenamed("user_id", "_b_user")
    joined = a.join(b, [F.col("user_id") == F.col("_b_user"), F.col("b_pos") == F.col("a_pos") + 1])
    return joined.drop("_b_user")


def fail_pair_warnings(events: DataFrame, within_seconds: int | None = None) -> DataFrame:
    """A warning for every two adjacent fails of a user (``begin.next``).

    ``within_seconds`` keeps only pairs whose second fail comes strictly
    less than that many seconds after the first (``within``).
    """
    pairs = consecutive_fails(events, 2)
    if within_seconds is not None:
        pairs = pairs.where(F.col("last_fail_time") - F.col("first_fail_time") < within_seconds)
    return pairs.withColumn("warn_msg", F.lit(LOGIN_WARNING))


def next_fail(events: DataFrame) -> DataFrame:
    """Each fail with the user's next fail, skipping other events (``followedBy``)."""
    fails = events.where("fail")
    a = _side(fails, "a_", ["seq", "ts", "nf"])
    b = _side(fails, "b_", ["seq", "ts", "nf"])
    return a.join(b, [a.user_id == b.user_id, b.b_nf == a.a_nf + 1]).select(
        a.user_id,
        F.col("a_seq").alias("first_seq"),
        F.col("b_seq").alias("next_seq"),
        (F.unix_seconds("b_ts") - F.unix_seconds("a_ts")).alias("gap"),
    )


def fail_not_followed_by_fail(events: DataFrame) -> DataFrame:
    """Fails whose very next event exists and is not a fail (``notNext``)."""
    a = _side(events.where("fail"), "a_", ["seq", "pos"])
    b = _side(events, "b_", ["seq", "pos", "fail", "event_type"])
    return (
        a.join(b, [a.user_id == b.user_id, b.b_pos == a.a_pos + 1])
        .where(~F.col("b_fail"))
        .select(
            a.user_id,
            F.col("a_seq").alias("seq"),
            F.col("b_seq").alias("next_seq"),
            F.col("b_event_type").alias("next_event_type"),
        )
    )


def nth_later_success(events: DataFrame, n: int = 3) -> DataFrame:
    """For each fail, its ``n``-th later success, other events in between (``times``)."""
    a = _side(events.where("fail"), "a_", ["seq", "ts", "ns"])
    b = _side(events.where(is_success()), "b_", ["seq", "ts", "ns"])
    return a.join(b, [a.user_id == b.user_id, b.b_ns == a.a_ns + n]).select(
        a.user_id,
        F.col("a_seq").alias("fail_seq"),
        F.col("b_seq").alias("third_seq"),
        (F.unix_seconds("b_ts") - F.unix_seconds("a_ts")).alias("span"),
    )


def success_after_fails(events: DataFrame, n: int = 2) -> DataFrame:
    """Successes right after at least ``n`` unbroken fails of the same user.

    ``events`` are numbered by :func:`sequence_positions`.  The last event that
    was no fail is carried from block to block, so a run of fails may be of any
    length.  ``seq, user_id, ip, fails, first_fail_time, success_time``; ``fails``
    is the length of the whole run.
    """
    broken = events.withColumn("_other", F.when(~F.col("fail"), F.col("pos")))
    seen = running_max(broken, "_other", "_last_other", order="pos", partition=["user_id"], block=seq_block("pos", RUN_BLOCK))
    run_start = F.coalesce("_last_other", F.lit(0)) + 1
    alerts = seen.where(is_success()).withColumn("_first", run_start).withColumn("fails", F.col("pos") - run_start).where(F.col("fails") >= n)
    first = events.where("fail").select("user_id", F.col("pos").alias("_first"), F.unix_seconds("ts").alias("first_fail_time"))
    return alerts.join(first, ["user_id", "_first"]).select(
        "seq", "user_id", "ip", "fails", "first_fail_time", F.unix_seconds("ts").alias("success_time")
    )


def pattern_candidates(events: DataFrame, successes: int = 3) -> DataFrame:
    """Every (adjacent fail pair, branch) of the full pattern with how far it got.

    Branch 0 anchors at the second fail B; branch ``successes`` at the
    ``successes``-th success after B (null while there is none).  Columns:
    the pair's ``user_id, first_seq, last_seq, first_fail_time,
    last_fail_time, first_pos``, ``branch``, ``anchor_pos``, ``next_fail``
    (null when the anchor has no next event yet), ``later_seq`` (the first
    fail after the anchor) and ``matched`` / ``decided`` flags.
    """
    pairs = _adjacent_pairs(events)
    base = [
        "user_id",
        F.col("a_seq").alias("first_seq"),
        F.col("b_seq").alias("last_seq"),
        F.unix_seconds("a_ts").alias("first_fail_time"),
        F.unix_seconds("b_ts").alias("last_fail_time"),
        F.col("a_pos").alias("first_pos"),
    ]
    skip = pairs.select(
        *base, F.lit(0).alias("branch"), F.col("b_pos").alias("anchor_pos"), F.col("b_nf").alias("_anchor_nf")
    )
    succ = events.where(is_success()).select(
        F.col("user_id").alias("_s_user"),
        F.col("ns").alias("_s_ns"),
        F.col("pos").alias("_s_pos"),
        F.col("nf").alias("_s_nf"),
    )
    with_s = pairs.join(
        succ, [F.col("user_id") == F.col("_s_user"), F.col("_s_ns") == F.col("b_ns") + successes], "left"
    )
    taken = with_s.select(
        *base, F.lit(successes).alias("branch"), F.col("_s_pos").alias("anchor_pos"), F.col("_s_nf").alias("_anchor_nf")
    )
    cands = skip.unionByName(taken)
    nxt = events.select(
        F.col("user_id").alias("_n_user"), F.col("pos").alias("_next_pos"), F.col("fail").alias("next_fail")
    )
    later = events.where("fail").select(
        F.col("user_id").alias("_l_user"), F.col("nf").alias("_later_nf"), F.col("seq").alias("later_seq")
    )
    out = cands.join(
        nxt, [F.col("user_id") == F.col("_n_user"), F.col("_next_pos") == F.col("anchor_pos") + 1], "left"
    ).join(later, [F.col("user_id") == F.col("_l_user"), F.col("_later_nf") == F.col("_anchor_nf") + 1], "left")
    matched = F.col("anchor_pos").isNotNull() & (F.col("next_fail") == F.lit(False)) & F.col("later_seq").isNotNull()
    decided = F.col("anchor_pos").isNotNull() & F.col("next_fail").isNotNull() & (
        F.col("next_fail") | F.col("later_seq").isNotNull()
    )
    return out.select(
        "user_id",
        "first_seq",
        "last_seq",
        "first_fail_time",
        "last_fail_time",
        "first_pos",
        F.col("branch").cast("int").alias("branch"),
        "anchor_pos",
        "next_fail",
        "later_seq",
        F.coalesce(matched, F.lit(False)).alias("matched"),
        F.coalesce(decided, F.lit(False)).alias("decided"),
    )


FULL_PATTERN_COLUMNS = ["user_id", "first_seq", "branch", "last_seq", "first_fail_time", "last_fail_time", "warn_msg"]


def full_login_pattern(events: DataFrame, successes: int = 3) -> DataFrame:
    """fail, next fail, optionally ``successes`` successes, not next fail, later a fail.

    Branch 0 skips the optional step and anchors at the second fail B;
    branch ``successes`` anchors at the ``successes``-th success after B.
    A branch matches when the event right after its anchor is not a fail
    and a fail comes later.  One row per matching branch.
    """
    cands = pattern_candidates(events, successes).where("matched")
    return cands.withColumn("warn_msg", F.lit(LOGIN_WARNING)).select(*FULL_PATTERN_COLUMNS)
