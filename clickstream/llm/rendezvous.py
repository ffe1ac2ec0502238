"""Weighted rendezvous sharding: a record's key alone decides where it goes.

Every shard draws a number for the record from a hash of the record's key and
the shard's name, stretched by the shard's weight; the largest wins.  A new
shard draws without touching the other draws, so it only takes records for
itself, and a removed shard only gives away its own.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstream.operators.ordered import ordered_positions

# Rows of one shard are numbered in this many groups side by side.
NUMBERING_GROUPS = 1024


def shard_of(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard (int) that wins ``key``; ``weights`` gives each shard's share.

    A shard with twice the weight gets twice the records.  All null keys go
    to the same shard.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("at least one shard is needed, and every weight must be above 0")
    shards = F.array(*[F.struct(F.lit(int(s)).alias("shard"), F.lit(float(w)).alias("weight")) for s, w in weights.items()])

    def draw(shard: Column) -> Column:
        # 53 bits, half a step away from 0 and 1, whose logarithms are useless
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard.shard), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-shard.weight / F.ln(uniform)).alias("draw"), shard.shard.alias("shard"))

    return F.array_max(F.transform(shards, draw)).shard


def into_shards(rows: DataFrame, key: str, weights: Mapping[int, float]) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard, without gaps from 0.

    Repeated keys land in one shard, with a slot each.  An empty table stays
    empty.  Columns of ``rows`` named ``shard`` or ``slot`` are replaced.
    """
    placed = rows.drop("shard", "slot").withColumn("shard", shard_of(F.col(key), weights))
    group = F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(NUMBERING_GROUPS))
    numbered = ordered_positions(placed, ["shard"], [key], group, position="slot", levels=0)
    return numbered.withColumn("slot", F.col("slot") - 1)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, each of several files."""
    spread = F.pmod(F.col("slot"), F.lit(8))
    sharded.repartition("shard", spread).write.partitionBy("shard").parquet(path)
