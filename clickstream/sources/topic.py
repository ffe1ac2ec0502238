"""The behaviour topic: subscription options and message decoding.

The live source is Spark's Kafka connector (``spark-sql-kafka`` must be on
the classpath).  A new query starts at ``starting_offsets``; a restarted one
goes on from its own checkpoint.  Offsets that a consumer group committed are
not read.  Decoding is separate so the same code turns a captured
topic (a table with ``partition``, ``offset``, ``msg_time`` and ``value``)
into the message frame the jobs read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_TOPIC = "HotItems"


def topic_options(brokers: str, topic: str = DEFAULT_TOPIC, group_id: str | None = None, starting_offsets: str = "latest", fail_on_data_loss: bool = True) -> dict[str, str]:
    """Options for ``readStream.format('kafka')``; brokers are required.

    Messages that expired before they were read stop the job, unless
    ``fail_on_data_loss`` is switched off.
    """
    if not brokers:
        raise ValueError("brokers are required, e.g. 'host1:9092,host2:9092'")
    opts = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if group_id:
        opts["kafka.group.id"] = group_id
    return opts


def read_topic(
    spark: SparkSession, brokers: str, topic: str = DEFAULT_TOPIC, group_id: str | None = None, starting_offsets: str = "latest"
) -> DataFrame:
    """Subscribe to the topic as a stream of decoded messages."""
    raw = spark.readStream.format("kafka").options(**topic_options(brokers, topic, group_id, starting_offsets)).load()
    return decode_kafka_records(raw)


def decode_kafka_records(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Kafka records (binary ``value``, ``partition``, ``offset``, ``timestamp``) to messages.

    ``keep`` names extra columns to pass through unchanged.
    """
    return raw.select(
        *keep,
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("value").cast("string").alias("value"),
    )


def as_delivered(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """A captured topic table in the shape that the topic delivers, with a binary value."""
    return messages.select(
        *keep, "partition", "offset", F.col("msg_time").cast("timestamp").alias("timestamp"), F.col("value").cast("binary").alias("value")
    )


def captured_messages(messages: DataFrame) -> DataFrame:
    """A captured topic table as the message frame: ``seq, partition, offset, msg_time, value``.

    The table is first put in the shape the topic delivers and decoded by the
    same code the live stream uses.
    """
    return decode_kafka_records(as_delivered(messages, keep=("seq",)), keep=("seq",))
