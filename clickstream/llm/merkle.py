"""A manifest of hashes that proves which records a dataset holds.

Every record has a digest.  The digests of a part of the dataset, in the order
of their keys, are the leaves of a tree in which each node is the digest of up
to sixteen nodes below it; the roots of all parts are the leaves of one more
tree, whose root stands for the whole dataset.  A record is proved by the
digests beside its path to that root.

Trees are cut into blocks of 4,096 leaves with the three levels above them.
The roots of the blocks are the leaves of further blocks, until one is left, so
no task ever holds more than a block.  A block stores its nodes in van Emde
Boas order: the upper half of its levels first, then one subtree after the
other with the lower half, each laid out the same way.  Where a node lies
follows from its level and number, and a run of leaves lies beside its parent.
"""

from __future__ import annotations

from functools import lru_cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from clickstream.llm.graphs import materialized

FANOUT = 16
BLOCK_LEVELS = 3
BLOCK_LEAVES = FANOUT**BLOCK_LEVELS

_STEP = StructType().add("left", StringType()).add("right", StringType())
_STEPS = ArrayType(_STEP)
_ARROW_STEPS = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def record_digest(*values: Column) -> Column:
    """SHA-256 of the values: each ``-`` if null, else its length in UTF-8 bytes, a colon and itself."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)).cast("binary"), 256)


# ------------------------------------------------------------------ blocks

def _digest(text: bytes) -> bytes:
    return sha256(text).hexdigest().encode()


@lru_cache
def places(levels: int) -> list[np.ndarray]:
    """For each of ``levels`` levels, root first, where its nodes lie in van Emde Boas order."""
    if levels == 1:
        return [np.zeros(1, int)]
    upper, lower = places(levels // 2), places(levels - levels // 2)
    size = sum(map(len, lower))
    starts = sum(map(len, upper)) + size * np.arange(FANOUT ** len(upper))
    return upper + [np.add.outer(starts, level).ravel() for level in lower]


def _levels(size: int) -> int:
    """Levels above the leaves in a block of a tree with ``size`` leaves."""
    return next((n for n in range(BLOCK_LEVELS) if FANOUT**n >= size), BLOCK_LEVELS)


@F.arrow_udf(StructType().add("root", StringType()).add("nodes", BinaryType()))
def _built(leaves: pa.Array, size: pa.Array) -> pa.Array:
    """The root of each block, and all its nodes."""
    roots, stored = [], []
    for digests, whole in zip(leaves, size.to_pylist()):
        nodes = [d.encode() for d in digests.as_py()]
        where = places(_levels(whole) + 1)
        block = np.full(sum(map(len, where)), b"0" * 64)
        used = 0
        for place in reversed(where):
            block[place[: len(nodes)]] = nodes
            used = max(used, place[len(nodes) - 1] + 1)
            root = nodes[0]
            nodes = [_digest(b"".join(nodes[i : i + FANOUT])) for i in range(0, len(nodes), FANOUT)]
        roots.append(root.decode())
        stored.append(bytes.fromhex(block[:used].tobytes().decode()))
    return pa.StructArray.from_arrays([pa.array(roots, pa.string()), pa.array(stored, pa.binary())], ["root", "nodes"])


class Block:
    """A stored block, read for the nodes beside a path."""

    def __init__(self, nodes: bytes, leaves: int, size: int) -> None:
        text = np.frombuffer(nodes.hex().encode(), "S64")
        self.levels = []
        for place in reversed(places(_levels(size) + 1)):
            self.levels.append(text[place[:leaves]])
            leaves = -(-leaves // FANOUT)

    def steps(self, number: int, level: int = 0) -> list[tuple[bytes, bytes]]:
        """From node ``number`` of ``level`` up: the digests to its left and right in each run."""
        found = []
        for nodes in self.levels[level:-1]:
            run = number - number % FANOUT
            found.append((nodes[run:number].tobytes(), nodes[number + 1 : run + FANOUT].tobytes()))
            number //= FANOUT
        return found


@F.arrow_udf(ArrayType(_STEPS))
def _handed_down(nodes: pa.Array, leaves: pa.Array, size: pa.Array, above: pa.Array) -> pa.Array:
    """For each leaf of each block, the steps from it to the dataset's root."""
    rows = []
    for stored, count, whole, steps in zip(*(x.to_pylist() for x in (nodes, leaves, size, above))):
        block = Block(stored, count, whole)
        own = ([{"left": a.decode(), "right": b.decode()} for a, b in block.steps(i)] for i in range(count))
        rows.append([x + steps for x in own])
    return pa.array(rows, pa.list_(_ARROW_STEPS))


_PROVED = StructType().add("leaf", StringType()).add("proof_sha256", StringType()).add("folded_root", StringType())


@F.arrow_udf(ArrayType(_PROVED))
def _proved(nodes: pa.Array, claims: pa.Array, size: pa.Array, above: pa.Array) -> pa.Array:
    """For each leaf of each block, the digest of its proof and the root that follows from what is claimed."""
    rows = []
    for stored, claimed, whole, upper in zip(nodes, claims, size.to_pylist(), above.to_pylist()):
        claimed = claimed.as_py()
        block = Block(stored.as_py(), len(claimed), whole)
        upper = [(s["left"].encode(), s["right"].encode()) for s in upper]
        found = []
        for number, (leaf, claim) in enumerate(zip(block.levels[0].tolist(), claimed)):
            steps = block.steps(number) + upper
            proof = sha256(b"".join(left + right for left, right in steps)).hexdigest()
            node = claim.encode() if claim else leaf
            for left, right in steps:
                node = _digest(left + node + right)
            found.append((leaf.decode(), proof, node.decode()))
        rows.append([dict(zip(_PROVED.names, f)) for f in found])
    return pa.array(rows, pa.list_(pa.struct([(name, pa.string()) for name in _PROVED.names])))


# ------------------------------------------------------------------ trees

def _numbered(leaves: DataFrame) -> DataFrame:
    """Add ``position``, from 0 in the order of ``key`` within each ``tree``, and ``size``, the tree's leaves.

    Ranges of the order are counted where they lie, so no task holds a whole tree.
    """
    ranges = leaves.repartitionByRange("tree", "key", "leaf").sortWithinPartitions("tree", "key", "leaf")
    ranges = materialized(ranges.withColumn("range", F.spark_partition_id()))
    tree = Window.partitionBy("tree")
    counts = ranges.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.select(
        "tree",
        "range",
        F.sum("rows").over(tree).alias("size"),
        F.coalesce(F.sum("rows").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
    )
    place = F.row_number().over(Window.partitionBy("tree", "range").orderBy("key", "leaf"))
    return ranges.join(counts, ["tree", "range"]).withColumn("position", F.col("before") + place - 1).drop("range", "before")


def _stored(leaves: DataFrame) -> list[DataFrame]:
    """The blocks over numbered leaves, then the blocks over their roots, until every tree has one root."""
    found = []
    nodes = leaves
    while not found or not nodes.isEmpty():
        members = F.sort_array(F.collect_list(F.struct("position", "key", "leaf", "claimed")))
        blocks = nodes.groupBy("tree", "size", F.floor(F.col("position") / BLOCK_LEAVES).alias("block")).agg(members.alias("members"))
        blocks = blocks.withColumn("built", _built(F.col("members.leaf"), F.col("size")))
        kept = F.transform("members", lambda m: F.struct(m["key"].alias("key"), m["claimed"].alias("claimed")))
        found.append(materialized(blocks.select("tree", "size", "block", kept.alias("members"), "built.root", "built.nodes")))
        nodes = found[-1].where(F.col("size") > BLOCK_LEAVES).select(
            "tree",
            F.ceil(F.col("size") / BLOCK_LEAVES).alias("size"),
            F.col("block").alias("position"),
            F.lit(None).cast("string").alias("key"),
            F.col("root").alias("leaf"),
            F.lit(None).cast("string").alias("claimed"),
        )
    return found


def _roots(levels: list[DataFrame]) -> DataFrame:
    """``tree, root`` of every tree."""
    tops = [blocks.where(F.col("size") <= BLOCK_LEAVES).select("tree", "root") for blocks in levels]
    return reduce(DataFrame.unionByName, tops)


def _leaves(blocks: DataFrame, carried: list[str]) -> DataFrame:
    """``tree, number, key`` of every leaf of the blocks, the steps ``above`` it, and the columns ``carried``."""
    steps = _handed_down("nodes", F.size("members").cast("long"), "size", "above")
    leaves = F.arrays_zip(F.col("members.key").alias("key"), steps.alias("above"))
    number = F.col("block") * BLOCK_LEAVES + F.col("place")
    each = blocks.select("tree", "block", *carried, F.posexplode(leaves).alias("place", "leaf"))
    return each.select("tree", number.alias("number"), "leaf.key", "leaf.above", *carried)


def _lowest(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest blocks, each with the steps ``above`` it and whatever else ``tops`` has for its tree."""
    carried = [c for c in tops.columns if c not in ("tree", "above")]
    blocks = None
    for level in reversed(levels):
        found = level.where(F.col("size") <= BLOCK_LEAVES).join(tops, "tree")
        if blocks is not None:
            upper = _leaves(blocks, carried).drop("key").withColumnRenamed("number", "block")
            found = found.unionByName(level.where(F.col("size") > BLOCK_LEAVES).join(upper, ["tree", "block"]))
        blocks = found
    return blocks


def proved(records: DataFrame) -> DataFrame:
    """Prove every record against the root of all: one row per record.

    ``records`` has ``part`` (string), ``key``, ``leaf`` and ``claimed``, two
    digests: the one in the manifest and the one that the record has now, null
    if it is the same.  Further columns are ignored.  Parts go by the bytes of
    their names, null first, and records by ``key``, null first, then ``leaf``.
    Repeated records are leaves of their own.  Returns ``key, leaf, subroot``
    (its part's), ``root``, ``proof_sha256`` (of the digests beside its path),
    ``folded_root`` (what the claim leads to) and ``verified``.  No records
    give no rows.
    """
    nothing = F.lit(None).cast("string").alias("claimed")
    name = F.coalesce(F.concat(F.lit("="), F.col("part")), F.lit(""))
    parts = _stored(_numbered(materialized(records.select(name.alias("tree"), "key", "leaf", "claimed"))))
    subroots = _roots(parts)
    whole = _stored(_numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("leaf"), nothing)))
    top = _lowest(whole, _roots(whole).select("tree", F.col("root").alias("whole"), F.array().cast(_STEPS).alias("above")))
    tops = _leaves(top, ["whole"]).select(F.col("key").alias("tree"), "above", "whole")
    blocks = _lowest(parts, tops.join(subroots.withColumnRenamed("root", "subroot"), "tree"))
    proofs = _proved("nodes", "members.claimed", "size", "above")
    each = blocks.select("subroot", "whole", F.explode(F.arrays_zip(F.col("members.key").alias("key"), proofs.alias("proof"))).alias("leaf"))
    return each.select(
        "leaf.key",
        "leaf.proof.leaf",
        "subroot",
        F.col("whole").alias("root"),
        "leaf.proof.proof_sha256",
        "leaf.proof.folded_root",
        (F.col("leaf.proof.folded_root") == F.col("whole")).alias("verified"),
    )
