"""Following a folder of log files: every line once, with its place in its file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickstream.sources.sinks import append_new

LINE_SCHEMA = "file string, line_no bigint, line string"


def numbered_lines(lines: DataFrame) -> DataFrame:
    """``file, line_no, line`` from whole files read as ``file, block, value``.

    Large files are read in blocks.  Lines are numbered within their block, and
    only the number of lines of each block is added up per file.
    """
    placed = lines.withColumn("_row", F.monotonically_increasing_id())
    order = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("file", "block").agg(F.count(F.lit(1)).alias("_lines"))
    blocks = blocks.select("file", "block", F.coalesce(F.sum("_lines").over(order), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("file", "block").orderBy("_row"))
    # one carriage return before the newline belongs to the line's end
    line = F.when(F.endswith("value", F.lit("\r")), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
    return placed.join(blocks, ["file", "block"]).select("file", (F.col("_before") + place).alias("line_no"), line.alias("line"))


def follow_lines(spark: SparkSession, logs: str, path: str) -> DataStreamWriter:
    """A query, ready to start, that appends the lines of new files in the folder ``logs`` to the table at ``path``.

    A file counts as complete once it is there, and is read in one
    micro-batch.  Lines end only at newlines.
    """
    lines = spark.readStream.format("text").option("lineSep", "\n").load(logs)
    named = lines.select(F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")

    def append(batch: DataFrame, batch_id: int) -> None:
        append_new(numbered_lines(batch), f"{path}/batch={batch_id}", LINE_SCHEMA, ["file", "line_no"])

    return named.writeStream.foreachBatch(append)
