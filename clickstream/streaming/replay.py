"""Run folders, replay of a table as a file stream, and running a query to the end."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickstream.sources.sinks import path_exists

_EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    Uses the SparkContext checkpoint directory or ``spark.checkpoint.dir``.
    Only a local-mode session without either gets a fresh temporary folder;
    on a cluster the setting is required, as executors must all see it.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d.rstrip("/")
    if sc.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="clickstream-checkpoints-")
        sc.setCheckpointDir(d)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a continuous job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def arrival_chunks(table: DataFrame, chunks: int = 4, order: str = "seq") -> Iterator[DataFrame]:
    """Cut ``table`` into ``chunks`` contiguous ranges of ``order``, first to last.

    Rows without ``order`` come first.  An empty table gives one empty chunk.
    """
    bounds = table.agg(F.min(order).alias("lo"), F.max(order).alias("hi")).first()
    if bounds.lo is None:
        yield table
        return
    step = -(-(bounds.hi - bounds.lo + 1) // max(1, chunks))
    for start in range(bounds.lo, bounds.hi + 1, step):
        inside = F.col(order).between(start, start + step - 1)
        yield table.where(inside | F.col(order).isNull() if start == bounds.lo else inside)


def replay(
    table: DataFrame, folder: str, checkpoint: str, writer: Callable[[DataFrame], DataStreamWriter], chunks: int = 4, order: str = "seq"
) -> None:
    """Feed ``table`` to a continuous job as a live source would, in ``chunks`` micro-batches.

    Each chunk is copied into ``folder`` by as many tasks as it has
    partitions.  The query that ``writer`` sets up then resumes from
    ``checkpoint``, takes all new files as one micro-batch and stops, so the
    order of batches does not rest on the files' times.  Rows that an earlier
    replay has copied into the same folder are not fed again.

    Timers that a chunk's clock sets off run with the next chunk; only after
    the last one they get a micro-batch of their own.
    """
    spark = table.sparkSession

    def feed(last: bool = True) -> None:
        before = spark.conf.get(_EMPTY_BATCHES)
        spark.conf.set(_EMPTY_BATCHES, before if last else "false")
        try:
            stream = spark.readStream.schema(table.schema).parquet(folder)
            writer(stream).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
        finally:
            spark.conf.set(_EMPTY_BATCHES, before)

    if path_exists(spark, folder):
        feed()  # what was copied before the last stop
        last = spark.read.schema(table.schema).parquet(folder).agg(F.max(order)).first()[0]
        table = table.where(F.col(order) > last) if last is not None else table
        if table.isEmpty():
            return
    parts = list(arrival_chunks(table, chunks, order))
    for number, chunk in enumerate(parts, 1):
        chunk.write.mode("append").parquet(folder)
        feed(last=number == len(parts))
