"""Rankings of sliding windows as a continuous job, with the counts in Spark's state store.

Whether a row still counts in a window depends on the largest event time of all
rows before it, while Spark's watermark moves once per micro-batch.  So there
are two queries.  The first decides for each row and writes how many rows each
window gains, a folder per micro-batch.  The second adds these counts up in
Spark's state until its watermark has passed a window and all that may come
late, then ranks the window and forgets it.  Windows that are still open are
ranked from the state as it is, so their latest ranking replaces earlier ones.

Short slides put a row in very many windows.  So neighbouring windows may share
an entry of the state, with a count for each of them; they are then ranked and
forgotten together, once the last of them is over.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickstream.operators.lateness import first_kept_window, with_prior_max
from clickstream.operators.ranking import window_topn
from clickstream.operators.windows import runs_by_block, sliding_window_runs
from clickstream.sources.sinks import append_new, path_exists


@dataclass(frozen=True)
class WindowRanking:
    """The most frequent values of ``key`` in each window.

    ``folder`` holds all that the job writes, its checkpoints too; another
    job on the same folder goes on where the last one stopped.  Rows may be
    ``delay_ms`` out of order, and a window takes late ones for ``lateness_ms``
    more.  Rows that ``counted`` leaves out only move the clock.  ``shared``
    windows have their counts in one entry of the state.
    """

    spark: SparkSession
    folder: str
    key: str
    key_type: str
    top_n: int
    size_ms: int
    slide_ms: int
    delay_ms: int
    lateness_ms: int
    counted: Column | None = None
    shared: int = 1

    @property
    def _gains(self) -> str:
        return f"{self.folder}/gains"

    @property
    def _clocks(self) -> str:
        return f"{self.folder}/clocks"

    @property
    def _closed(self) -> str:
        return f"{self.folder}/rankings"

    @property
    def _checkpoint(self) -> str:
        return f"{self.folder}/counts-checkpoint"

    def _clock_before(self, batch_id: int) -> int | None:
        if not path_exists(self.spark, self._clocks):
            return None
        clocks = self.spark.read.schema("batch_id bigint, clock bigint").parquet(self._clocks)
        return clocks.where(F.col("batch_id") < batch_id).agg(F.max("clock")).first()[0]

    def gains(self, rows: DataFrame, before: int | None) -> DataFrame:
        """What ``rows`` add to each run of windows, after the event time ``before``."""
        stamped = with_prior_max(rows.withColumn("event_ms", F.unix_millis("ts")), "event_ms", "_prior")
        clock = F.greatest("_prior", F.lit(before).cast("bigint"))
        stamped = stamped.withColumn("_first", first_kept_window(clock - self.delay_ms, self.lateness_ms, self.slide_ms))
        counted = stamped if self.counted is None else stamped.where(self.counted)
        runs = sliding_window_runs(counted, [self.key], "event_ms", self.size_ms, self.slide_ms, first_index="_first")
        return runs_by_block(runs, [self.key], self.shared).select(F.col("_block").alias("block"), self.key, "run_start", "run_end", "cnt")

    def count_rows(self, batch: DataFrame, batch_id: int) -> None:
        """The first query's ``foreachBatch`` function; records arrive in the order of ``seq``."""
        batch = batch.persist()
        try:
            gained = self.gains(batch, self._clock_before(batch_id))
            append_new(gained, f"{self._gains}/batch={batch_id}", self._gain_schema, ["run_start", self.key])
            clock = batch.agg(F.lit(batch_id).cast("bigint").alias("batch_id"), F.max(F.unix_millis("ts")).alias("clock"))
            clock.write.mode("append").parquet(self._clocks)
        finally:
            batch.unpersist()

    @property
    def _gain_schema(self) -> str:
        return f"block bigint, {self.key} {self.key_type}, run_start bigint, run_end bigint, cnt bigint"

    def rank_windows(self) -> DataStreamWriter:
        """The second query, ready to start once the first one has written something."""
        gains = self.spark.readStream.schema(self._gain_schema).parquet(self._gains)
        # the last window of a block ends up to this long after the rows in the block, so the watermark stays behind the clock
        reach = self.size_ms + (self.shared - 1) * self.slide_ms
        behind = f"{reach + self.delay_ms + self.lateness_ms} milliseconds"
        first = F.col("block") * self.shared
        timed = gains.withColumn("end", F.timestamp_millis((first + self.shared - 1) * self.slide_ms)).withWatermark("end", behind)
        inside = [(F.col("run_start") <= first + i) & (first + i < F.col("run_end")) for i in range(self.shared)]
        sums = [F.sum(F.when(covered, F.col("cnt"))).alias(place) for covered, place in zip(inside, self._places)]
        counts = timed.groupBy("end", self.key).agg(*sums)

        def rank(closed: DataFrame, batch_id: int) -> None:
            append_new(self._ranked(closed), self._closed, self._ranking_schema, ["window_end"])

        return counts.writeStream.outputMode("append").foreachBatch(rank).option("checkpointLocation", self._checkpoint)

    @property
    def _ranking_schema(self) -> str:
        return f"window_end bigint, rank int, {self.key} {self.key_type}, cnt bigint"

    @property
    def _places(self) -> list[str]:
        """Columns with the counts of the windows in a block, first to last."""
        return [f"cnt{i}" for i in range(self.shared)]

    def _ranked(self, counts: DataFrame) -> DataFrame:
        end = F.unix_millis("end")
        places = [F.struct((end - (self.shared - 1 - i) * self.slide_ms).alias("window_end"), F.col(c).alias("cnt")) for i, c in enumerate(self._places)]
        windows = counts.select(self.key, F.inline(F.array(*places))).where("cnt IS NOT NULL")
        return window_topn(windows, self.key, self.top_n)

    def rankings(self) -> DataFrame:
        """The latest ranking of every window, open or closed: ``window_end, rank, key, cnt``."""
        state = self.spark.read.format("statestore").load(self._checkpoint)
        counts = ", ".join(f"{place}: bigint" for place in self._places)  # the state calls each of them sum
        state = state.select("key.end", f"key.{self.key}", F.col("value").cast(f"struct<{counts}>").alias("value"))
        still_open = self._ranked(state.select("end", self.key, "value.*"))
        closed = self.spark.read.schema(self._ranking_schema).parquet(self._closed)
        return closed.unionByName(still_open)
