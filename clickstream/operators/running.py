"""Per-key running totals in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickstream.operators.ordered import DEFAULT_SEQ_BLOCK, ordered_positions, seq_block


def keyed_running_sum(
    updates: DataFrame,
    key: str = "key",
    value: str = "value",
    order: str = "seq",
    out: str = "running_sum",
    seq_block_width: int = DEFAULT_SEQ_BLOCK,
) -> DataFrame:
    """For every row, the sum of its key's non-null values so far: ``seq, key, running_sum``.

    Null values add nothing; the total is null until the key's first
    non-null value.  A key with a large share of the updates is split into
    ``seq`` blocks (see :mod:`clickstream.operators.ordered`).
    """
    totals = ordered_positions(
        updates.select(order, key, value),
        [key],
        [order],
        seq_block(order, seq_block_width),
        position=None,
        sums={out: value},
    )
    return totals.select(order, key, totals[out].cast("bigint").alias(out))
