"""Order-dependent aggregates that do not funnel a hot key into one task.

A window function over ``partitionBy(key).orderBy(...)`` sends every row of
a key to one task.  When one user, ad or key holds a large share of the
rows, that task is the whole job.  These helpers compute the same running
values in two levels instead:

1. cut each partition into *blocks*, contiguous ranges of the order
   (a range of ``seq`` or of event seconds), and aggregate each block with
   a partial + final hash aggregate;
2. take an exclusive prefix over the block totals of each partition (one
   small row per block) -- itself in levels of super blocks -- join it back
   on ``(partition, block)``, and finish with a window over
   ``(partition, block)`` only.

No task ever holds more than one block of one partition, plus a bounded
number of block totals.  Blocks must be contiguous in the order: a block
column must never decrease as the order key increases.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default block widths: seq units for arrival order, seconds for event time.
DEFAULT_SEQ_BLOCK = 1 << 16
DEFAULT_BLOCK_SECONDS = 60


def seq_block(seq: str = "seq", width: int = DEFAULT_SEQ_BLOCK) -> Column:
    """Blocks of ``width`` consecutive ``seq`` values."""
    return F.floor(F.col(seq) / F.lit(width))


def time_block(ts: str = "ts", seconds: int = DEFAULT_BLOCK_SECONDS) -> Column:
    """Blocks of ``seconds`` of event time (contiguous in ``(ts, seq)`` order)."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000))


def running_max(
    df: DataFrame,
    value: str,
    out: str,
    *,
    order: str = "seq",
    partition: Sequence[str] = (),
    inclusive: bool = False,
    block: Column | None = None,
    fanout: int = 4096,
    levels: int = 1,
    _depth: int = 0,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among earlier rows in ``order``.

    ``inclusive`` also counts the row itself.  Rows with no earlier row get
    null.  ``order`` must be unique within a partition.  The prefix over the
    block maxima is itself taken in ``levels`` further levels of ``fanout``
    blocks each, so even a global maximum (no partition) never sends more
    than a few thousand block rows to one task.
    """
    part = list(partition)
    blk_col, max_col, before_col = f"_blk{_depth}", f"_blk_max{_depth}", f"_before{_depth}"
    blk = block if block is not None else seq_block(order)
    tagged = df.withColumn(blk_col, blk)
    blocks = tagged.groupBy(*part, blk_col).agg(F.max(value).alias(max_col))
    if levels > 0:
        blocks = running_max(
            blocks,
            max_col,
            before_col,
            order=blk_col,
            partition=part,
            block=F.floor(F.col(blk_col) / F.lit(fanout)),
            fanout=fanout,
            levels=levels - 1,
            _depth=_depth + 1,
        ).select(*part, blk_col, before_col)
    else:
        w_blocks = Window.partitionBy(*part).orderBy(blk_col).rowsBetween(Window.unboundedPreceding, -1)
        blocks = blocks.select(*part, blk_col, F.max(max_col).over(w_blocks).alias(before_col))
    joined = tagged.join(blocks, [*part, blk_col])
    end = 0 if inclusive else -1
    w_rows = Window.partitionBy(*part, blk_col).orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    return joined.withColumn(out, F.greatest(F.col(before_col), F.max(value).over(w_rows))).drop(blk_col, before_col)


def ordered_positions(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[str],
    block: Column,
    *,
    position: str | None = "pos",
    counters: Mapping[str, Column] | None = None,
    sums: Mapping[str, str] | None = None,
    fanout: int = 4096,
    levels: int = 1,
) -> DataFrame:
    """Number rows and keep running counts within each partition.

    Adds ``position`` (1, 2, ... in ``order``), for each ``counters`` entry
    the running number of rows where the predicate holds, and for each
    ``sums`` entry ``out -> column`` the running sum of the column's
    non-null values (null while there are none).  All values include the
    current row.  ``order`` must be unique within a partition.  The prefix
    over block totals is taken in ``levels`` further levels of ``fanout``
    blocks (see :func:`exclusive_prefix_sums`).
    """
    part = list(partition)
    counters = dict(counters or {})
    sums = dict(sums or {})
    tagged = df.withColumn("_blk", block)
    for name, pred in counters.items():
        tagged = tagged.withColumn(f"_p_{name}", F.coalesce(pred, F.lit(False)).cast("long"))
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.sum(f"_p_{name}").alias(f"_c_{name}") for name in counters]
    for name, col in sums.items():
        aggs += [F.sum(col).alias(f"_s_{name}"), F.count(col).alias(f"_k_{name}")]
    blocks = tagged.groupBy(*part, "_blk").agg(*aggs)
    totals = ["_n"] + [f"_c_{n}" for n in counters]
    for name in sums:
        totals += [f"_s_{name}", f"_k_{name}"]
    prefix = exclusive_prefix_sums(blocks, part, "_blk", totals, fanout=fanout, levels=levels)
    blocks = prefix.select(*part, "_blk", *[f"_o{c}" for c in totals])
    joined = tagged.join(blocks, [*part, "_blk"])
    w_rows = Window.partitionBy(*part, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    cols = []
    if position:
        cols.append((F.col("_o_n") + F.row_number().over(Window.partitionBy(*part, "_blk").orderBy(*order))).alias(position))
    for name in counters:
        cols.append((F.col(f"_o_c_{name}") + F.sum(f"_p_{name}").over(w_rows)).alias(name))
    for name, col in sums.items():
        seen = F.col(f"_o_k_{name}") + F.count(col).over(w_rows)
        total = F.col(f"_o_s_{name}") + F.coalesce(F.sum(col).over(w_rows), F.lit(0))
        cols.append(F.when(seen > 0, total).alias(name))
    helper = ["_blk", "_o_n"] + [f"_p_{n}" for n in counters] + [f"_o_c_{n}" for n in counters]
    helper += [f"_o_s_{n}" for n in sums] + [f"_o_k_{n}" for n in sums]
    keep = [c for c in joined.columns if c not in helper]
    return joined.select(*keep, *cols)


def exclusive_prefix_sums(
    blocks: DataFrame,
    partition: Sequence[str],
    block: str,
    columns: Sequence[str],
    *,
    fanout: int = 4096,
    levels: int = 1,
    _depth: int = 0,
) -> DataFrame:
    """Per block, the sums of ``columns`` over all earlier blocks of its partition.

    Returns ``partition..., block, _o<column>...`` (0 where there is none).
    With ``levels > 0`` blocks are grouped ``fanout`` at a time into super
    blocks whose own prefix is computed the same way, so no task sees more
    than ``fanout`` block rows of one partition.
    """
    part = list(partition)
    if levels <= 0:
        w = Window.partitionBy(*part).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
        return blocks.select(
            *part, block, *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"_o{c}") for c in columns]
        )
    sup = f"_sup{_depth}"
    tagged = blocks.withColumn(sup, F.floor(F.col(block) / F.lit(fanout)))
    sup_totals = tagged.groupBy(*part, sup).agg(*[F.sum(c).alias(c) for c in columns])
    sup_prefix = exclusive_prefix_sums(sup_totals, part, sup, columns, fanout=fanout, levels=levels - 1, _depth=_depth + 1)
    joined = tagged.join(sup_prefix, [*part, sup])
    w = Window.partitionBy(*part, sup).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    return joined.select(
        *part,
        block,
        *[(F.col(f"_o{c}") + F.coalesce(F.sum(c).over(w), F.lit(0))).alias(f"_o{c}") for c in columns],
    )


def dense_positions(df: DataFrame, block_cols: Sequence[str], order: str, out: str) -> DataFrame:
    """Number all rows 1, 2, ... by ``(block_cols..., order)``.

    Blocks are whole groups of the order (for example a file split); only
    one small row per block meets in a single task.
    """
    blocks = df.groupBy(*block_cols).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(*block_cols).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*block_cols, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    joined = df.join(blocks, list(block_cols))
    w_rows = Window.partitionBy(*block_cols).orderBy(order)
    return joined.withColumn(out, F.col("_off") + F.row_number().over(w_rows)).drop("_off")
