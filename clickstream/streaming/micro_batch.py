"""Exactly-once micro-batch jobs with state kept as Parquet tables.

Some continuous jobs need, for every row, the largest event time of all
rows that arrived before it -- a global running maximum across partitions
-- and then keyed state (window counts, per-user buffers).  Spark's
built-in watermark advances once per micro-batch, so these jobs run in
``foreachBatch`` instead: each batch is processed as a batch DataFrame
together with the state the previous batch left, and writes new state and
outputs.

Exactly once, across restarts:

* every batch writes its outputs and state into fresh folders
  ``<root>/<out|state>/<name>/batch_id=<b>/attempt=<id>`` and then appends a
  row ``(batch_id, attempt)`` to ``<root>/commits``;
* a batch that Spark replays after a failure finds its commit row and does
  nothing; an attempt that died before committing is ignored by readers;
* readers keep only committed attempts, so a half-written folder is never
  read and nothing is ever deleted.

State tables hold only what later batches still need (open windows, the
counters of open days, per-user buffers); they are rewritten per batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstream.sources.sinks import path_exists


@dataclass
class BatchContext:
    """What a step sees: the batch, the previous state and whether input has ended."""

    spark: SparkSession
    batch_id: int
    state: Mapping[str, DataFrame | None]
    final: bool = False


@dataclass
class StepResult:
    state: dict[str, DataFrame] = field(default_factory=dict)
    outputs: dict[str, DataFrame] = field(default_factory=dict)


Step = Callable[[DataFrame, BatchContext], StepResult]


class MicroBatchJob:
    """Run ``step`` once per micro-batch with committed, versioned state and outputs."""

    def __init__(self, spark: SparkSession, root: str, step: Step, input_schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.step = step
        self.input_schema = input_schema

    # ------------------------------------------------------------ commit log
    @property
    def _commits_path(self) -> str:
        return f"{self.root}/commits"

    def commits(self) -> DataFrame | None:
        if not path_exists(self.spark, self._commits_path):
            return None
        return self.spark.read.schema("batch_id bigint, attempt string, final boolean").parquet(self._commits_path)

    def _committed(self) -> list[tuple[int, str, bool]]:
        c = self.commits()
        if c is None:
            return []
        return sorted((r.batch_id, r.attempt, r.final) for r in c.collect())

    # ------------------------------------------------------------ state
    def _state_at(self, batch_id: int, attempt: str, name: str) -> DataFrame | None:
        path = f"{self.root}/state/{name}/batch_id={batch_id}/attempt={attempt}"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            return None
        return self.spark.read.parquet(path)

    def _previous_state(self, before: int, names: list[str] | None = None) -> dict[str, DataFrame | None]:
        done = [c for c in self._committed() if c[0] < before and not c[2]]
        if not done:
            return {}
        b, attempt, _ = done[-1]
        names = names or self._state_names(b, attempt)
        return {n: self._state_at(b, attempt, n) for n in names}

    def _state_names(self, batch_id: int, attempt: str) -> list[str]:
        from clickstream.sources.sinks import list_children

        names = []
        for n in list_children(self.spark, f"{self.root}/state"):
            if path_exists(self.spark, f"{self.root}/state/{n}/batch_id={batch_id}/attempt={attempt}/_SUCCESS"):
                names.append(n)
        return names

    # ------------------------------------------------------------ processing
    def _run(self, batch: DataFrame, batch_id: int, final: bool) -> None:
        if any(c[0] == batch_id and c[2] == final for c in self._committed()):
            return  # already committed: a replay after a failure
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ctx = BatchContext(self.spark, batch_id, self._previous_state(batch_id + (1 if final else 0)), final)
            result = self.step(batch, ctx)
            attempt = "a" + uuid.uuid4().hex
            for name, df in result.outputs.items():
                df.write.parquet(f"{self.root}/out/{name}/batch_id={batch_id}/final={str(final).lower()}/attempt={attempt}")
            if not final:
                for name, df in result.state.items():
                    df.write.parquet(f"{self.root}/state/{name}/batch_id={batch_id}/attempt={attempt}")
            self.spark.createDataFrame([(batch_id, attempt, final)], "batch_id bigint, attempt string, final boolean").coalesce(
                1
            ).write.mode("append").parquet(self._commits_path)
        finally:
            batch.unpersist()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` callback."""
        self._run(batch, batch_id, final=False)

    def finish(self) -> None:
        """Input has ended: let the step emit what waits for a later watermark."""
        done = [c for c in self._committed() if not c[2]]
        last = done[-1][0] if done else -1
        empty = self.spark.createDataFrame([], self.input_schema)
        self._run(empty, last, final=True)

    # ------------------------------------------------------------ outputs
    def output(self, name: str) -> DataFrame:
        """All committed rows of output ``name``, with ``batch_id`` and ``final`` columns."""
        path = f"{self.root}/out/{name}"
        commits = self.commits()
        if commits is None or not path_exists(self.spark, path):
            raise ValueError(f"no committed output {name!r} under {self.root}")
        rows = self.spark.read.option("basePath", path).parquet(path)
        rows = rows.withColumn("final", F.col("final").cast("string") == F.lit("true")).withColumn(
            "batch_id", F.col("batch_id").cast("bigint")
        ).withColumn("attempt", F.col("attempt").cast("string"))
        return rows.join(commits.select("batch_id", "attempt", "final"), ["batch_id", "final", "attempt"], "left_semi")

    def settled(self, name: str) -> DataFrame:
        """Output ``name`` of a step that emits each row once, or again after an end of input that wasn't the last."""
        done = self._committed()
        rows = self.output(name).where(~F.col("final") | (F.col("batch_id") == (done[-1][0] if done else -1)))
        return rows.drop("batch_id", "final", "attempt")

    def latest(self, name: str, key: list[str]) -> DataFrame:
        """Output ``name`` as a table: for each ``key``, the rows of its latest emission."""
        rows = self.output(name).withColumn("_emit", F.col("batch_id") * 2 + F.col("final").cast("int"))
        w = Window.partitionBy(*key)
        newest = rows.withColumn("_newest", F.max("_emit").over(w)).where(F.col("_emit") == F.col("_newest"))
        return newest.drop("batch_id", "final", "attempt", "_emit", "_newest")
