"""Per-batch steps of the continuous jobs (see :mod:`clickstream.streaming.micro_batch`).

Every step follows the same rule for late data as the batch lateness
analysis: a row's watermark is the largest event time of all rows that
arrived before it (the ``clock`` carried between batches, combined with a
prefix maximum inside the batch) minus the disorder bound.  The final
result of each job therefore equals the batch job over the rows it keeps,
whatever the batch boundaries are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstream.functions.bloom import bloom_offset
from clickstream.operators import sequences as seqs
from clickstream.operators.lateness import first_kept_window, with_prior_max
from clickstream.operators.windows import sliding_window_counts
from clickstream.streaming.micro_batch import BatchContext, Step, StepResult


# ------------------------------------------------------------------ clock

def _clock_value(ctx: BatchContext) -> int | None:
    clock = ctx.state.get("clock")
    if clock is None:
        return None
    row = clock.first()
    return None if row is None else row.max_ms


def _stamp(batch: DataFrame, ctx: BatchContext, time_col: str = "event_ms") -> tuple[DataFrame, int | None, int | None]:
    """Add ``_prior`` (largest earlier event time, ms) to every row; return it with the clock before and after."""
    before = _clock_value(ctx)
    stamped = with_prior_max(batch, time_col, "_in_batch")
    prior = F.col("_in_batch") if before is None else F.greatest(F.col("_in_batch"), F.lit(before))
    stamped = stamped.withColumn("_prior", prior).drop("_in_batch")
    batch_max = batch.agg(F.max(time_col).alias("m")).first().m
    after = before if batch_max is None else (batch_max if before is None else max(before, batch_max))
    return stamped, before, after


def _clock_frame(ctx: BatchContext, value: int | None) -> DataFrame:
    return ctx.spark.createDataFrame([(value,)], "max_ms bigint")


def _with_event_ms(batch: DataFrame) -> DataFrame:
    return batch.withColumn("event_ms", F.unix_millis("ts"))


def _add_counts(old: DataFrame | None, new: DataFrame, keys: list[str]) -> DataFrame:
    if old is None:
        return new
    return old.unionByName(new).groupBy(*keys).agg(F.sum("cnt").cast("bigint").alias("cnt"))


# ------------------------------------------------------------------ hourly visitors

def hourly_distinct_step(
    id_expr: Column,
    size_ms: int,
    delay_ms: int,
    row_filter: Column,
    emit_open: bool,
) -> Step:
    """Distinct ids per tumbling window, without lateness.

    State: ``clock`` and the distinct ``(window_end, vid)`` of open windows.
    With ``emit_open`` every touched window's absolute count is emitted in
    each batch (an upsert store); otherwise a window is emitted once, when it
    closes.
    """

    def step(batch: DataFrame, ctx: BatchContext) -> StepResult:
        rows = _with_event_ms(batch)
        stamped, before, after = _stamp(rows, ctx)
        wm = F.col("_prior") - F.lit(delay_ms)
        end = (F.floor(F.col("event_ms") / size_ms) + 1) * size_ms
        kept = stamped.where(row_filter).withColumn("window_end", end).where(wm.isNull() | (wm < F.col("window_end") - 1))
        fresh = kept.select("window_end", id_expr.alias("vid")).distinct()
        old = ctx.state.get("ids")
        ids = fresh if old is None else old.unionByName(fresh).distinct()
        wm_after = None if after is None else after - delay_ms
        all_ends = ids.select("window_end").distinct()
        if ctx.final:
            emit_ends = all_ends
        elif emit_open:
            emit_ends = fresh.select("window_end").distinct()
        elif wm_after is None:
            emit_ends = all_ends.limit(0)
        else:
            emit_ends = all_ends.where(F.col("window_end") - 1 <= wm_after)
        counts = ids.join(emit_ends, "window_end", "left_semi").groupBy("window_end").agg(
            F.count(F.lit(1)).cast("bigint").alias("uv")
        )
        keep = ids if wm_after is None else ids.where(F.col("window_end") - 1 > wm_after)
        return StepResult(state={"clock": _clock_frame(ctx, after), "ids": keep}, outputs={"counts": counts})

    return step


def bloom_vid() -> Column:
    return bloom_offset(F.col("user_id"))


# ------------------------------------------------------------------ capped clicks per province

def province_clicks_step(size_ms: int, slide_ms: int, delay_ms: int) -> Step:
    """Count passed clicks per province in sliding windows.

    Takes all clicks, as each moves the clock, with their ``status`` under the
    cap.  State: ``clock`` and the counts of open windows.  ``counts`` has a
    window once it has closed.
    """

    def step(batch: DataFrame, ctx: BatchContext) -> StepResult:
        stamped, before, after = _stamp(_with_event_ms(batch), ctx)
        wm = F.col("_prior") - F.lit(delay_ms)
        passed = stamped.where(F.col("status") == "pass").withColumn("_first", first_kept_window(wm, 0, slide_ms))
        fresh = sliding_window_counts(passed, ["province"], "event_ms", size_ms, slide_ms, first_index="_first")
        counts = _add_counts(ctx.state.get("counts"), fresh, ["window_end", "province"])
        wm_after = None if after is None else after - delay_ms
        if ctx.final:
            closed = F.lit(True)
        elif wm_after is None:
            closed = F.lit(False)
        else:
            closed = F.col("window_end") - 1 <= wm_after
        return StepResult(
            state={"clock": _clock_frame(ctx, after), "counts": counts.where(~closed)}, outputs={"counts": counts.where(closed)}
        )

    return step


# ------------------------------------------------------------------ login patterns

def _sealed_rows(batch: DataFrame, ctx: BatchContext, bound_s: int):
    """Kept rows of the batch and the clock; rows at least ``bound_s`` behind are dropped."""
    rows = batch.withColumn("event_ms", F.unix_seconds("ts") * 1000)
    stamped, before, after = _stamp(rows, ctx)
    behind = F.col("_prior") - F.col("event_ms")
    kept = stamped.where(F.col("_prior").isNull() | (behind < bound_s * 1000))
    return kept.select("seq", "user_id", "ip", "event_type", "ts"), after


def _buffer(kept: DataFrame, ctx: BatchContext, after: int | None, bound_s: int) -> DataFrame:
    """Buffered rows plus new ones, with ``sealed`` (no later row can precede it) and ``was_sealed``."""
    new = kept.withColumn("was_sealed", F.lit(False))
    old = ctx.state.get("buffer")
    rows = new if old is None else old.unionByName(new)
    if ctx.final:
        sealed = F.lit(True)
    elif after is None:
        sealed = F.lit(False)
    else:
        # a later kept row has ts > clock - bound, i.e. ts >= clock - (bound - 1) in whole seconds
        sealed = F.unix_seconds("ts") * 1000 <= F.lit(after - (bound_s - 1) * 1000)
    return rows.withColumn("sealed", sealed | F.col("was_sealed"))


def _next_buffer(rows: DataFrame, events: DataFrame, keep_from: DataFrame | None) -> DataFrame:
    """Unsealed rows, plus sealed rows from each user's ``keep_from`` position (default: the last sealed row)."""
    last = events.groupBy("user_id").agg(F.max("pos").alias("_last"))
    if keep_from is not None:
        last = last.join(keep_from, "user_id", "left").select(
            "user_id", F.least(F.col("_last"), F.coalesce(F.col("_from"), F.col("_last"))).alias("_last")
        )
    keep_sealed = events.join(last, "user_id").where(F.col("pos") >= F.col("_last")).select("seq")
    unsealed = rows.where(~F.col("sealed"))
    kept_sealed = rows.where("sealed").join(keep_sealed, "seq", "left_semi").withColumn("was_sealed", F.lit(True))
    cols = ["seq", "user_id", "ip", "event_type", "ts", "was_sealed"]
    return unsealed.select(*cols).unionByName(kept_sealed.select(*cols))


def login_pairs_step(bound_s: int = 3) -> Step:
    """Adjacent failed logins per user once both are sealed by the watermark.

    State: ``clock`` and a per-user ``buffer``: unsealed rows plus the last
    sealed row, so a pair across two batches is still found.  A pair is
    emitted in the batch that seals its second fail.
    """

    def step(batch: DataFrame, ctx: BatchContext) -> StepResult:
        kept, after = _sealed_rows(batch, ctx, bound_s)
        rows = _buffer(kept, ctx, after, bound_s)
        events = seqs.sequence_positions(rows.where("sealed"), persist=False)
        pairs = seqs.consecutive_fails(events, 2)
        fresh_b = rows.where(F.col("sealed") & ~F.col("was_sealed")).select(F.col("seq").alias("last_seq"))
        warnings = pairs.join(fresh_b, "last_seq", "left_semi").withColumn("warn_msg", F.lit(seqs.LOGIN_WARNING))
        return StepResult(
            state={"clock": _clock_frame(ctx, after), "buffer": _next_buffer(rows, events, None)},
            outputs={"warnings": warnings.select(
                "user_id", "first_seq", "last_seq", "first_fail_time", "last_fail_time", "warn_msg"
            )},
        )

    return step


def login_pattern_step(bound_s: int = 3, successes: int = 3) -> Step:
    """The full login pattern over sealed rows.

    A match is emitted in the batch that seals the fail completing it.  The
    buffer keeps each user's sealed rows from the oldest pair whose branches
    are not yet decided, so a match may span any number of batches.
    """

    def step(batch: DataFrame, ctx: BatchContext) -> StepResult:
        kept, after = _sealed_rows(batch, ctx, bound_s)
        rows = _buffer(kept, ctx, after, bound_s)
        events = seqs.sequence_positions(rows.where("sealed"), persist=False)
        cands = seqs.pattern_candidates(events, successes)
        fresh = rows.where(F.col("sealed") & ~F.col("was_sealed")).select(F.col("seq").alias("later_seq"))
        matches = cands.where("matched").join(fresh, "later_seq", "left_semi").withColumn(
            "warn_msg", F.lit(seqs.LOGIN_WARNING)
        )
        pending = cands.where(~F.col("decided")).groupBy("user_id").agg(F.min("first_pos").alias("_from"))
        return StepResult(
            state={"clock": _clock_frame(ctx, after), "buffer": _next_buffer(rows, events, pending)},
            outputs={"matches": matches.select(*seqs.FULL_PATTERN_COLUMNS)},
        )

    return step
