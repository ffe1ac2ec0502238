"""Continuous jobs, and their replay over a folder of raw tables.

Each ``*_stream`` function replays one raw table of ``data_dir`` as a file
stream in arrival order (``chunks`` micro-batches), runs the continuous job
to the end of the input with a checkpoint under the session's checkpoint
folder, and returns the job's output table.  Against a live source, build
the step from :mod:`clickstream.streaming.steps`, wrap it in a
:class:`~clickstream.streaming.micro_batch.MicroBatchJob` and pass
``job.process`` to ``foreachBatch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickstream.functions.fields import format_window_end
from clickstream.functions.text import warning_line
from clickstream.operators.clicks import DEFAULT_MAX_COUNT, blacklist_warnings
from clickstream.operators.ordered import dense_positions
from clickstream.sources import ingest
from clickstream.sources.tables import read_table
from clickstream.sources.topic import as_delivered, decode_kafka_records
from clickstream.streaming import stateful
from clickstream.streaming import steps
from clickstream.streaming.click_cap import CAPPED_SCHEMA, GRACE_MS, capped_clicks, capped_stream, settled
from clickstream.streaming.log_files import LINE_SCHEMA, follow_lines
from clickstream.streaming.landing import HISTORY_SCHEMA, landing
from clickstream.streaming.micro_batch import MicroBatchJob
from clickstream.streaming.replay import new_run_folder, replay
from clickstream.streaming.window_ranking import WindowRanking

BEHAVIOR_SCHEMA = "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, ts timestamp"
LOGIN_SCHEMA = "seq bigint, user_id bigint, ip string, event_type string, ts timestamp"

# A micro-batch has room for 2^36 messages.
BATCH_BITS = 36

# Windows that share an entry of the state: pages slide by 5 s, so theirs span 80 s; those of items span half an hour.
SHARED_PAGE_WINDOWS = 16
SHARED_ITEM_WINDOWS = 6

_PARSERS = {
    "behavior_msgs": ingest.parse_user_behavior,
    "access_lines": ingest.parse_access_log,
    "ad_click_lines": ingest.parse_ad_clicks,
    "login_lines": ingest.parse_logins,
}


def _run_micro_batches(spark: SparkSession, data_dir: str, table: str, name: str, step, schema: str, chunks: int) -> MicroBatchJob:
    run = new_run_folder(spark, name)
    job = MicroBatchJob(spark, f"{run}/job", step, schema)
    replay(
        read_table(spark, data_dir, table),
        f"{run}/input",
        f"{run}/checkpoint",
        lambda raw: _PARSERS[table](raw).valid.writeStream.foreachBatch(job.process),
        chunks,
    )
    job.finish()
    return job


# ------------------------------------------------------------------ history

def behavior_topic_landing(spark: SparkSession, data_dir: str, chunks: int = 4, run: str | None = None) -> DataFrame:
    """The history table after the captured topic has been delivered: every behaviour record once, by day.

    Messages that did not parse are in the folder ``quarantine`` beside it.
    """
    run = run or new_run_folder(spark, "behavior_topic_landing")

    def writer(captured: DataFrame) -> DataStreamWriter:
        return landing(decode_kafka_records(as_delivered(captured)), f"{run}/history", f"{run}/quarantine")

    replay(read_table(spark, data_dir, "behavior_msgs"), f"{run}/input", f"{run}/checkpoint", writer, chunks)
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{run}/history")


def followed_log_lines(spark: SparkSession, logs: str, run: str) -> DataFrame:
    """``file, line_no, line`` of all files in the folder ``logs`` so far; a later call on ``run`` adds new files."""
    query = follow_lines(spark, logs, f"{run}/lines").option("checkpointLocation", f"{run}/lines-checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(f"{LINE_SCHEMA}, batch int").parquet(f"{run}/lines").drop("batch")


# ------------------------------------------------------------------ rankings

def in_arrival_order(messages: DataFrame, batch_id: int) -> DataFrame:
    """Add ``seq`` to a micro-batch of decoded topic messages.

    Messages are numbered by time, partition and offset.  The numbers of a
    batch lie above those of all earlier batches, and a batch that is run
    again gets the same ones.
    """
    timed = messages.withColumn("_second", F.coalesce(F.unix_seconds("msg_time"), F.lit(0)))
    placed = timed.withColumn("_order", F.struct("msg_time", "partition", "offset"))
    numbered = dense_positions(placed, ["_second"], "_order", "_place")
    return numbered.withColumn("seq", F.lit(batch_id << BATCH_BITS) + F.col("_place")).drop("_second", "_order", "_place")


def item_ranking_job(
    spark: SparkSession, folder: str, top_n: int = 5, delay_ms: int = 500, lateness_ms: int = 5_000
) -> WindowRanking:
    """The most viewed items per hour, every five minutes, with all that the job writes in ``folder``."""
    views = F.col("behavior") == "pv"
    return WindowRanking(spark, folder, "item_id", "bigint", top_n, 3_600_000, 300_000, delay_ms, lateness_ms, views, SHARED_ITEM_WINDOWS)


def fed_by_topic(job: WindowRanking, messages: DataFrame) -> DataStreamWriter:
    """A query, ready to start, that counts behaviour messages from a topic for ``job``.

    ``messages`` is the stream that :func:`~clickstream.sources.topic.read_topic`
    returns.  Start the query with a ``checkpointLocation``; with the same one,
    and a job on the same folder, it resumes where it stopped.
    """

    def count(batch: DataFrame, batch_id: int) -> None:
        job.count_rows(ingest.parse_user_behavior(in_arrival_order(batch, batch_id)).valid, batch_id)

    return messages.writeStream.foreachBatch(count)


def rank_counted_windows(job: WindowRanking) -> None:
    """Rank the windows that what was counted so far has closed."""
    with stateful.rocksdb_state(job.spark):
        job.rank_windows().trigger(availableNow=True).start().awaitTermination()


def _replayed_ranking(job: WindowRanking, data_dir: str, table: str, chunks: int) -> DataFrame:
    def writer(raw: DataFrame) -> DataStreamWriter:
        return _PARSERS[table](raw).valid.writeStream.foreachBatch(job.count_rows)

    replay(read_table(job.spark, data_dir, table), f"{job.folder}/input", f"{job.folder}/checkpoint", writer, chunks)
    rank_counted_windows(job)
    return job.rankings()


def hot_items_topn_stream(
    spark: SparkSession,
    data_dir: str,
    top_n: int = 5,
    delay_ms: int = 500,
    lateness_ms: int = 5_000,
    chunks: int = 4,
    run: str | None = None,
) -> DataFrame:
    """Top items per 1 h / 5 min window, revised by accepted late rows.

    With ``run``, a folder of an earlier run, the job goes on where that one stopped.
    """
    job = item_ranking_job(spark, run or new_run_folder(spark, "hot_items_topn_stream"), top_n, delay_ms, lateness_ms)
    return _replayed_ranking(job, data_dir, "behavior_msgs", chunks)


def hot_pages_topn_stream(
    spark: SparkSession,
    data_dir: str,
    top_n: int = 3,
    delay_ms: int = 1_000,
    lateness_ms: int = 60_000,
    chunks: int = 4,
    run: str | None = None,
) -> DataFrame:
    """Top urls per 10 min / 5 s window, revised by accepted late requests."""
    folder = run or new_run_folder(spark, "hot_pages_topn_stream")
    job = WindowRanking(spark, folder, "url", "string", top_n, 600_000, 5_000, delay_ms, lateness_ms, shared=SHARED_PAGE_WINDOWS)
    return _replayed_ranking(job, data_dir, "access_lines", chunks)


# ------------------------------------------------------------------ visitors

def hourly_uv_exact_stream(spark: SparkSession, data_dir: str, delay_ms: int = 500, chunks: int = 4) -> DataFrame:
    """Distinct page-viewing users per hour, each hour written once when it closes."""
    step = steps.hourly_distinct_step(F.col("user_id"), 3_600_000, delay_ms, F.col("behavior") == "pv", emit_open=False)
    job = _run_micro_batches(spark, data_dir, "behavior_msgs", "hourly_uv_exact_stream", step, BEHAVIOR_SCHEMA, chunks)
    return job.latest("counts", ["window_end"]).select("window_end", "uv")


def hourly_uv_bloom_stream(spark: SparkSession, data_dir: str, delay_ms: int = 1, chunks: int = 4) -> DataFrame:
    """Bitmap visitor count per hour, upserted after every batch while the hour is open."""
    step = steps.hourly_distinct_step(steps.bloom_vid(), 3_600_000, delay_ms, F.col("behavior") == "pv", emit_open=True)
    job = _run_micro_batches(spark, data_dir, "behavior_msgs", "hourly_uv_bloom_stream", step, BEHAVIOR_SCHEMA, chunks)
    return job.latest("counts", ["window_end"]).select("window_end", "uv")


# ------------------------------------------------------------------ ad clicks

def cap_clicks(spark: SparkSession, data_dir: str, run: str, max_count: int = DEFAULT_MAX_COUNT, chunks: int = 4, grace_ms: int = GRACE_MS) -> str:
    """Replay the clicks through the daily cap; returns the table that it writes, a folder per status."""
    out = f"{run}/clicks"

    def writer(raw: DataFrame) -> DataStreamWriter:
        capped = capped_stream(ingest.parse_ad_clicks(raw).valid, max_count, grace_ms)
        return capped.writeStream.format("parquet").option("path", out).partitionBy("status")

    with stateful.rocksdb_state(spark):
        replay(read_table(spark, data_dir, "ad_click_lines"), f"{run}/input", f"{run}/checkpoint", writer, chunks)
    return out


def _capped(spark: SparkSession, data_dir: str, name: str, run: str | None, max_count: int, chunks: int) -> DataFrame:
    run = run or new_run_folder(spark, name)
    table = spark.read.schema(CAPPED_SCHEMA).parquet(cap_clicks(spark, data_dir, run, max_count, chunks))
    return capped_clicks(table, max_count)


def daily_click_cap_stream(
    spark: SparkSession, data_dir: str, max_count: int = DEFAULT_MAX_COUNT, chunks: int = 4, run: str | None = None
) -> DataFrame:
    """Every click labelled under the daily cap, in arrival order.

    With ``run``, a folder of an earlier run, the job goes on where that one stopped.
    """
    return _capped(spark, data_dir, "daily_click_cap_stream", run, max_count, chunks).select("seq", "user_id", "ad_id", "day", "click_no", "status")


def ad_blacklist_warnings_stream(
    spark: SparkSession, data_dir: str, max_count: int = DEFAULT_MAX_COUNT, chunks: int = 4, run: str | None = None
) -> DataFrame:
    """One warning per user, ad and day: the first click over the cap."""
    return blacklist_warnings(_capped(spark, data_dir, "ad_blacklist_warnings_stream", run, max_count, chunks), max_count)


def ad_clicks_by_province_stream(
    spark: SparkSession, data_dir: str, max_count: int = DEFAULT_MAX_COUNT, delay_ms: int = 1, chunks: int = 4, run: str | None = None
) -> DataFrame:
    """Capped clicks per province per 60 min / 5 s window.

    A second query follows the table that the cap writes.
    """
    run = run or new_run_folder(spark, "ad_clicks_by_province_stream")
    clicks = cap_clicks(spark, data_dir, run, max_count, chunks)
    job = MicroBatchJob(spark, f"{run}/job", steps.province_clicks_step(3_600_000, 5_000, delay_ms), CAPPED_SCHEMA)

    def count(batch: DataFrame, batch_id: int) -> None:
        job.process(settled(batch, spark.read.schema(CAPPED_SCHEMA).parquet(clicks), max_count), batch_id)

    query = spark.readStream.schema(CAPPED_SCHEMA).parquet(clicks).writeStream.foreachBatch(count)
    query.option("checkpointLocation", f"{run}/counts-checkpoint").trigger(availableNow=True).start().awaitTermination()
    job.finish()
    return job.settled("counts").select(format_window_end("window_end").alias("window_end"), "province", "cnt")


def printed_warnings(
    spark: SparkSession, data_dir: str, label: str = "black list", max_count: int = DEFAULT_MAX_COUNT, chunks: int = 4, run: str | None = None
) -> DataFrame:
    """Print a labelled line for every blacklist warning while the click cap runs; returns ``seq, line`` of all.

    A query that follows the table of capped clicks prints what each
    micro-batch brings, one partition of warnings at a time.
    """
    run = run or new_run_folder(spark, "printed_warnings")
    clicks = cap_clicks(spark, data_dir, run, max_count, chunks)
    table = spark.read.schema(CAPPED_SCHEMA).parquet(clicks)

    def lines(capped: DataFrame) -> DataFrame:
        return blacklist_warnings(capped, max_count).select("seq", warning_line(label).alias("line"))

    def show(batch: DataFrame, batch_id: int) -> None:
        for row in lines(settled(batch, table, max_count)).toLocalIterator():
            print(row.line, flush=True)

    query = spark.readStream.schema(CAPPED_SCHEMA).parquet(clicks).writeStream.foreachBatch(show)
    query.option("checkpointLocation", f"{run}/print-checkpoint").trigger(availableNow=True).start().awaitTermination()
    return lines(capped_clicks(table, max_count))


# ------------------------------------------------------------------ running totals

def keyed_running_sum_stream(spark: SparkSession, data_dir: str, chunks: int = 4) -> DataFrame:
    run = new_run_folder(spark, "keyed_running_sum_stream")
    out = f"{run}/totals"
    replay(
        read_table(spark, data_dir, "kv_updates"),
        f"{run}/input",
        f"{run}/checkpoint",
        lambda updates: stateful.running_sum_stream(updates).writeStream.format("parquet").option("path", out).outputMode("append"),
        chunks,
    )
    return spark.read.parquet(out)


# ------------------------------------------------------------------ logins

def login_fail_alerts_stream(spark: SparkSession, data_dir: str, bound_s: int = 3, chunks: int = 4) -> DataFrame:
    step = steps.login_pairs_step(bound_s)
    job = _run_micro_batches(spark, data_dir, "login_lines", "login_fail_alerts_stream", step, LOGIN_SCHEMA, chunks)
    return job.output("warnings").select(
        "user_id", "first_seq", "last_seq", "first_fail_time", "last_fail_time", "warn_msg"
    )


def login_fail_full_pattern_stream(spark: SparkSession, data_dir: str, bound_s: int = 3, chunks: int = 4) -> DataFrame:
    step = steps.login_pattern_step(bound_s)
    job = _run_micro_batches(spark, data_dir, "login_lines", "login_fail_full_pattern_stream", step, LOGIN_SCHEMA, chunks)
    return job.output("matches").select(
        "user_id", "first_seq", "branch", "last_seq", "first_fail_time", "last_fail_time", "warn_msg"
    )
