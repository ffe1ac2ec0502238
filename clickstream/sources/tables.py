"""Readers for the raw inputs and the other ways data enters a job."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream.sources import ingest

# The raw tables a data folder holds, with their line or value column.
RAW_TABLES = {
    "behavior_msgs": "value",
    "access_lines": "line",
    "ad_click_lines": "line",
    "login_lines": "line",
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))


def text_file_scan(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read text files line by line as ``(seq, line)``.

    ``seq`` is the line's position: files in path order, lines in file
    order.  Spark numbers lines per split without a global pass: the split's
    start offset and the row index within it order the lines, and
    ``row_number`` over that pair is computed on the small per-split counts
    only (see :func:`clickstream.operators.ordered.dense_positions`).
    """
    from clickstream.operators.ordered import dense_positions

    lines = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    numbered = dense_positions(lines, ["_file", "_block"], "_row", "seq")
    return numbered.select("seq", "line")


def collection_source(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """An ordered frame from literal rows; ``seq`` is the position, starting at 1."""
    data = [(i + 1, *row) for i, row in enumerate(rows)]
    return spark.createDataFrame(data, f"seq bigint, {schema}")


def behavior_records(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return ingest.parse_user_behavior(read_table(spark, data_dir, "behavior_msgs"), strict=strict).valid


def access_records(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return ingest.parse_access_log(read_table(spark, data_dir, "access_lines"), strict=strict).valid


def click_records(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return ingest.parse_ad_clicks(read_table(spark, data_dir, "ad_click_lines"), strict=strict).valid


def login_records(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return ingest.parse_logins(read_table(spark, data_dir, "login_lines"), strict=strict).valid


def parsed_input(spark: SparkSession, data_dir: str, name: str, strict: bool = False) -> ingest.Parsed:
    """Parse raw table ``name`` with its own parser."""
    raw = read_table(spark, data_dir, name)
    parser = {
        "behavior_msgs": ingest.parse_user_behavior,
        "access_lines": ingest.parse_access_log,
        "ad_click_lines": ingest.parse_ad_clicks,
        "login_lines": ingest.parse_logins,
    }[name]
    return parser(raw, strict=strict)
