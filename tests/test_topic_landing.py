"""Landing the topic: repeats, repeated micro-batches, quarantine. All messages are made up for the tests."""

from pyspark.sql import functions as F

from clickstream.sources.topic import decode_kafka_records
from clickstream.streaming import jobs
from clickstream.streaming.landing import land_records
from clickstream.streaming.replay import new_run_folder

SCHEMA = "seq long, partition int, offset long, msg_time timestamp, value string"
VALUES = ["7,1,2,pv,100", " 7,+1,2,pv,100,more", "7,1,2,PV,100", "7,1,2,pv,90000", "broken", None, "7,1,2,pv,100"]


def write_messages(spark, folder, count):
    rows = [(i, i % 3, i // 3, None, VALUES[i % len(VALUES)]) for i in range(count)]
    spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(f"{folder}/behavior_msgs.parquet")


def test_a_topic_delivered_again_adds_no_row(spark, tmp_path):
    data, run = str(tmp_path), new_run_folder(spark, "landing-test")
    for count in (len(VALUES), 3 * len(VALUES)):
        write_messages(spark, data, count)
        found = jobs.behavior_topic_landing(spark, data, chunks=2, run=run)
        assert sorted((r.user_id, r.item_id, r.behavior, r.ts.timestamp(), str(r.day)) for r in found.collect()) == [
            (7, 1, "PV", 100, "1970-01-01"),
            (7, 1, "pv", 100, "1970-01-01"),
            (7, 1, "pv", 90000, "1970-01-02"),
        ]
        aside = spark.read.parquet(f"{run}/quarantine").collect()
        expected = [(i % 3, i // 3, VALUES[i % len(VALUES)]) for i in range(count) if i % len(VALUES) in (4, 5)]
        assert sorted((r.partition, r.offset, r.value) for r in aside) == sorted(expected)


def test_a_repeated_micro_batch_changes_nothing(spark):
    path = f"{new_run_folder(spark, 'landing-batch')}/history"
    records = spark.range(50).select(*[F.col("id").alias(c) for c in ("user_id", "item_id")], F.lit(1).alias("category_id"), F.lit("pv").alias("behavior"), F.timestamp_seconds(F.col("id") * 9000).alias("ts"))
    land_records(records.where("user_id < 20"), path)
    for _ in range(2):
        land_records(records, path)
    assert spark.read.parquet(path).count() == 50


def test_records_without_a_number_are_decoded(spark):
    raw = spark.createDataFrame([(1, 2, None, bytearray(b"7,1,2,pv,100"))], "partition int, offset long, timestamp timestamp, value binary")
    assert decode_kafka_records(raw).first().value == "7,1,2,pv,100"
