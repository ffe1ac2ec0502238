"""Landing the behaviour topic in a history table, each record once.

A topic may deliver a record again, next second or months later.  So new
records are compared with the stored ones, but only with those of the days they
belong to, as the table is partitioned by day.  That also makes a micro-batch
safe to repeat: what it had written before a failure is found and left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickstream.functions.fields import utc_day
from clickstream.sources import ingest
from clickstream.sources.sinks import append_new, path_exists

RECORD = ["user_id", "item_id", "category_id", "behavior", "ts"]
HISTORY_SCHEMA = "user_id bigint, item_id bigint, category_id int, behavior string, ts timestamp, day date"
QUARANTINE_SCHEMA = "partition int, offset bigint, value string"


def land_records(records: DataFrame, path: str) -> None:
    """Append behaviour records that the history table at ``path`` doesn't hold yet."""
    fresh = records.select(*RECORD, utc_day("ts").alias("day")).distinct()
    spark = records.sparkSession
    if path_exists(spark, path):
        stored = spark.read.schema(HISTORY_SCHEMA).parquet(path)
        same_days = stored.join(fresh.select("day").distinct(), "day", "left_semi")
        fresh = fresh.join(same_days, ["day", *RECORD], "left_anti")
    fresh.write.mode("append").partitionBy("day").parquet(path)


def landing(messages: DataFrame, history: str, quarantine: str) -> DataStreamWriter:
    """A query, ready to start, that lands messages from the topic.

    ``messages`` is the stream that :func:`~clickstream.sources.topic.read_topic`
    returns.  One query at a time may write to a history table.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest.parse_user_behavior(batch.withColumn("seq", F.struct("partition", "offset")))
        land_records(parsed.valid, history)
        rejects = parsed.rejects.select("seq.partition", "seq.offset", "value").dropDuplicates(["partition", "offset"])
        append_new(rejects, quarantine, QUARANTINE_SCHEMA, ["partition", "offset"])

    return messages.writeStream.foreachBatch(land)
