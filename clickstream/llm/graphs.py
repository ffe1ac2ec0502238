"""Lineage cuts and connected components over edges held in a DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstream.streaming.replay import checkpoint_root


def materialized(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and read it from there.

    The copy outlives any executor, and later plans start from it instead of
    repeating the work behind it.
    """
    sc = df.sparkSession.sparkContext
    folder = checkpoint_root(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return df.checkpoint()


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with the session set to send texts to Python workers at most a few MB at a time.

    Workers keep the memory that their largest batch took, and several of them
    share an executor with the JVM.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return docs


def written(df: DataFrame) -> DataFrame:
    """Like :func:`materialized`, as a Parquet table: smaller where there are many rows of numbers."""
    path = f"{checkpoint_root(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that is not itself the smallest.

    ``edges`` has two bigint columns, in any order and direction; repeated
    edges, loops and rows with a null end are ignored.  Returns ``node, root``
    with one row per node whose component holds a smaller node.

    Each pass hangs the neighbours of every node on the smallest of them,
    first the larger neighbours, then the smaller ones, until nothing moves.
    That takes a number of passes logarithmic in the longest chain.  A pass
    needs only minima per node and joins, so a node with very many
    neighbours is never gathered in one place.
    """
    a, b = edges.columns
    current = materialized(
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where(
            F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("root"))
        ).distinct()
    )
    state = _fingerprint(current)
    while state[0]:
        flipped = current.select(F.col("root").alias("node"), F.col("node").alias("root"))
        both = current.unionByName(flipped)
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        larger = (
            both.join(least, "node")
            .where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
            .distinct()
        )
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = (
            larger.join(least, "node")
            .where(F.col("root") != F.col("least"))
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
        )
        current = materialized(smaller.unionByName(least.withColumnRenamed("least", "root")).distinct())
        before, state = state, _fingerprint(current)
        if before == state:
            break
    return current


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())
