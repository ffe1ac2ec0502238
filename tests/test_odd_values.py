"""Values at the edge of what the jobs accept. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F
from clickstream.sources import ingest
from clickstream.sources.sinks import labelled_lines, print_sink
from clickstream.sources.topic import topic_options
from clickstream.streaming.replay import new_run_folder, replay
from clickstream.streaming.stateful import running_sum_stream

ENDS = [-(2**63), 2**63 - 1]


@pytest.mark.parametrize("second", ENDS)
def test_lines_with_extreme_times_are_rejected(spark, second):
    parsers = {
        ingest.parse_ad_clicks: f"1,2,north,alpha,{second}",
        ingest.parse_logins: f"1,10.0.0.1,fail,{second}",
    }
    for parse, line in parsers.items():
        assert parse(spark.createDataFrame([(1, line)], "seq long, line string")).valid.count() == 0
    message = spark.createDataFrame([(1, 0, 0, f"1,2,3,pv,{second}")], "seq long, partition int, offset long, value string")
    assert ingest.parse_user_behavior(message.withColumn("msg_time", F.current_timestamp())).valid.count() == 0


def test_printed_rows_keep_nulls_and_are_complete(spark, capsys):
    rows = spark.createDataFrame([(i, None, "x") for i in range(30)], "a int, b string, c string")
    assert labelled_lines(rows, "warn").first().value == "warn> (0,null,x)"
    print_sink(rows, "warn")
    assert capsys.readouterr().out.count("warn> ") == 30


def test_lost_messages_stop_the_job_unless_told_otherwise():
    assert topic_options("host:1")["failOnDataLoss"] == "true"
    assert topic_options("host:1", fail_on_data_loss=False)["failOnDataLoss"] == "false"


def test_running_sum_is_exact_beside_a_null(spark):
    run = new_run_folder(spark, "sum-test")
    big = 2**53 + 1
    rows = spark.createDataFrame([(1, 1, big), (2, 1, None), (3, 2, None)], "seq long, key long, value long")
    replay(
        rows,
        f"{run}/in",
        f"{run}/checkpoint",
        lambda updates: running_sum_stream(updates).writeStream.format("parquet").option("path", f"{run}/out"),
        chunks=1,
    )
    assert sorted(tuple(r) for r in spark.read.parquet(f"{run}/out").collect()) == [(1, 1, big), (2, 1, big), (3, 2, None)]
