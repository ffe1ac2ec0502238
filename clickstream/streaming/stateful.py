"""Keyed running totals kept in Spark's state store (``applyInPandasWithState``).

The running total needs per-key state but no global watermark, so it uses
Spark's own checkpointed state and an exactly-once file sink.  Within a
micro-batch a key's rows are sorted by ``seq``; batches arrive in ``seq``
order, so the totals never depend on how the stream is split.  A key's rows
of one batch are bounded by the batch size (``maxFilesPerTrigger`` /
``maxOffsetsPerTrigger``), never by the key's whole history.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_PARTITIONS = "spark.sql.shuffle.partitions"
# A query keeps the number of its first run, so one started on few cores still gets this many.
MIN_STATE_PARTITIONS = 8


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, which timers and typed state need.

    New ones deal it into about as many partitions as there are cores: each
    partition opens and saves its store, and may start a Python worker, in every
    micro-batch, which takes far longer than to count a few rows.
    """
    before = {name: spark.conf.get(name) for name in (_PROVIDER, _PARTITIONS)}
    partitions = min(int(before[_PARTITIONS]), max(spark.sparkContext.defaultParallelism, MIN_STATE_PARTITIONS))
    spark.conf.set(_PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    spark.conf.set(_PARTITIONS, str(partitions))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


RUNNING_OUTPUT = "seq bigint, key bigint, running_sum bigint"


def _concat(frames: Iterator[pd.DataFrame]) -> pd.DataFrame:
    parts = list(frames)
    return pd.concat(parts, ignore_index=True) if len(parts) > 1 else parts[0]


def running_sum_stream(updates: DataFrame) -> DataFrame:
    """Per-key running total of non-null values, emitted for every update."""

    def accumulate(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = _concat(frames).sort_values("seq", kind="stable")
        total, seen = state.get if state.exists else (0, 0)
        sums = total + pdf["value"].astype("int64").cumsum()
        counts = seen + pdf["known"].astype("int64").cumsum()
        running = pd.array(np.where(counts > 0, sums, 0), dtype="Int64")
        running[(counts == 0).to_numpy()] = pd.NA
        state.update((int(sums.iloc[-1]), int(counts.iloc[-1])))
        yield pd.DataFrame({"seq": pdf["seq"].astype("int64"), "key": pdf["key"].astype("int64"), "running_sum": running})

    # pandas would turn a column with nulls into floats, which lose digits above 2^53
    whole = updates.select("seq", "key", F.coalesce("value", F.lit(0)).alias("value"), F.col("value").isNotNull().alias("known"))
    return whole.groupBy("key").applyInPandasWithState(
        accumulate, RUNNING_OUTPUT, "total long, seen long", "append", GroupStateTimeout.NoTimeout
    )
