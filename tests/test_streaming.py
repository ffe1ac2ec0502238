"""Continuous jobs: stream equals batch, restart from the checkpoint, replayed batches."""

import os

import pytest
from pyspark.sql import functions as F

from clickstream.sources import ingest
from clickstream.sources.tables import read_table
from clickstream.sources.topic import as_delivered, decode_kafka_records
from clickstream.streaming import jobs, steps
from clickstream.streaming.micro_batch import MicroBatchJob
from clickstream.streaming.oracles import STREAM_ORACLE_SQL
from clickstream.streaming.replay import arrival_chunks, new_run_folder, replay
from compare import diff


@pytest.mark.parametrize("name", sorted(STREAM_ORACLE_SQL))
def test_stream_equals_reference_sql(spark, small_dir, name):
    assert diff(getattr(jobs, name)(spark, small_dir), small_dir, STREAM_ORACLE_SQL[name]) is None


def test_arrival_chunks_hold_every_row_in_order(spark):
    rows = spark.range(3, 50, numPartitions=5).withColumnRenamed("id", "seq")
    for chunks in (1, 4, 9, 100):
        found = [sorted(r.seq for r in c.collect()) for c in arrival_chunks(rows, chunks)]
        assert sum(found, []) == list(range(3, 50)) and len(found) <= chunks
    assert [c.count() for c in arrival_chunks(rows.limit(0))] == [0]
    unnumbered = spark.createDataFrame([(1,), (2,), (None,)], "seq long")
    assert [c.count() for c in arrival_chunks(unnumbered, 2)] == [2, 1]


@pytest.mark.parametrize("chunks", [1, 9])
def test_number_of_batches_changes_nothing(spark, small_dir, chunks):
    got = jobs.keyed_running_sum_stream(spark, small_dir, chunks=chunks)
    assert diff(got, small_dir, STREAM_ORACLE_SQL["keyed_running_sum_stream"]) is None


def test_topic_messages_feed_the_item_ranking(spark, small_dir):
    """Records as a topic delivers them, without ``seq``; each batch is run by a job made anew, and windows close in between."""
    run = new_run_folder(spark, "topic-test")
    raw = read_table(spark, small_dir, "behavior_msgs")

    def writer(captured):
        records = as_delivered(captured)
        return jobs.fed_by_topic(jobs.item_ranking_job(spark, f"{run}/job"), decode_kafka_records(records))

    lo, hi = raw.agg(F.min("seq"), F.max("seq")).first()
    for end in ((lo + hi) // 3, (lo + hi) // 2, hi):
        replay(raw.where(F.col("seq") <= end), f"{run}/input", f"{run}/checkpoint", writer, 1)
        jobs.rank_counted_windows(jobs.item_ranking_job(spark, f"{run}/job"))
    job = jobs.item_ranking_job(spark, f"{run}/job")
    assert diff(job.rankings(), small_dir, STREAM_ORACLE_SQL["hot_items_topn_stream"]) is None
    closed = spark.read.parquet(f"{run}/job/rankings")
    assert 0 < closed.count() < job.rankings().count()
    # a micro-batch that is run again changes nothing
    job.count_rows(ingest.parse_user_behavior(raw.where("seq < 0")).valid, 0)
    assert diff(job.rankings(), small_dir, STREAM_ORACLE_SQL["hot_items_topn_stream"]) is None


def test_rankings_of_no_rows(spark, small_dir, tmp_path):
    read_table(spark, small_dir, "access_lines").limit(0).write.parquet(str(tmp_path / "access_lines.parquet"))
    assert jobs.hot_pages_topn_stream(spark, str(tmp_path)).count() == 0


def test_page_windows_share_entries(spark, small_dir):
    run = new_run_folder(spark, "shared-windows")
    jobs.hot_pages_topn_stream(spark, small_dir, chunks=1, run=run)
    gained = spark.read.parquet(f"{run}/gains").agg(F.count("*").alias("entries"), F.sum(F.col("run_end") - F.col("run_start")).alias("windows")).first()
    assert 0 < gained.entries * 4 < gained.windows


def test_item_windows_share_entries(spark, small_dir):
    run = new_run_folder(spark, "shared-item-windows")
    jobs.hot_items_topn_stream(spark, small_dir, chunks=1, run=run)
    gained = spark.read.parquet(f"{run}/gains").agg(F.count("*").alias("entries"), F.sum(F.col("run_end") - F.col("run_start")).alias("windows")).first()
    assert 0 < gained.entries * 2 < gained.windows


def test_restart_loses_and_repeats_nothing(spark, small_dir):
    raw = read_table(spark, small_dir, "behavior_msgs")
    run = new_run_folder(spark, "restart-test")
    lo, hi = raw.agg(F.min("seq"), F.max("seq")).first()
    mid = (lo + hi) // 2
    step = steps.hourly_distinct_step(F.col("user_id"), 3_600_000, 500, F.col("behavior") == "pv", emit_open=False)
    job = MicroBatchJob(spark, f"{run}/job", step, jobs.BEHAVIOR_SCHEMA)
    writer = lambda job: lambda stream: ingest.parse_user_behavior(stream).valid.writeStream.foreachBatch(job.process)
    replay(raw.where(F.col("seq") <= mid), f"{run}/input", f"{run}/checkpoint", writer(job), 2)
    # the query stops; more input arrives; a new query resumes from the checkpoint
    restarted = MicroBatchJob(spark, f"{run}/job", step, jobs.BEHAVIOR_SCHEMA)
    replay(raw.where(F.col("seq") > mid), f"{run}/input", f"{run}/checkpoint", writer(restarted), 2)
    restarted.finish()
    got = restarted.latest("counts", ["window_end"]).select("window_end", "uv")
    assert diff(got, small_dir, STREAM_ORACLE_SQL["hourly_uv_exact_stream"]) is None
    assert restarted.output("counts").groupBy("window_end").count().where("count > 1").count() == 0


def test_replayed_batch_is_ignored(spark, small_dir):
    raw = ingest.parse_user_behavior(read_table(spark, small_dir, "behavior_msgs")).valid
    run = new_run_folder(spark, "replay-test")
    step = steps.hourly_distinct_step(F.col("user_id"), 3_600_000, 500, F.col("behavior") == "pv", emit_open=True)
    job = MicroBatchJob(spark, run, step, jobs.BEHAVIOR_SCHEMA)
    job.process(raw, 0)
    first = job.output("counts").count()
    job.process(raw, 0)
    assert job.output("counts").count() == first
    assert job.commits().count() == 1
