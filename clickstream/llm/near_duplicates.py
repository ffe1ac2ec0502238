"""Near-duplicate documents: fast similarity sketches, banding, exact verification.

A document is the set of its distinct word shingles.  Its sketch has a fixed
number of coordinates.  In each round, every shingle is hashed into one
coordinate, and a coordinate keeps the smallest hash of the first round that
reached it.  Long documents fill all coordinates in a round or two, short
ones in a few more, and a last series of rounds aimed at one coordinate each
guarantees that none stays empty.  Two documents agree in a coordinate with a
probability equal to their Jaccard similarity, as with classic MinHash, at a
cost of one hash per shingle instead of one per shingle and coordinate.

Bands of coordinates propose *neighbourhoods* of documents.  Inside a
neighbourhood all pairs are compared on their full shingle sets, in blocks of
bounded size, and only a spanning forest of the confirmed links leaves a
task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstream.llm.graphs import connected_components, in_small_batches, materialized

SHINGLE_WORDS = 5
# Of pairs that are just similar enough, one in so many shares no band.
PAIRS_PER_MISS = 13_000
# Coordinates in a band, fewer if a sketch would have more than the most it can hold.
BAND_ROWS, SKETCH_SIZE = 9, 2000
# Documents compared in one task: a block, or two blocks of one neighbourhood.
BLOCK = 512

_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = 0x9E3779B97F4A7C15
_WRAP = (1 << 64) - 1
# A coordinate has 12 bits for the round (sketches of up to 2,000 coordinates) and 52 for the hash.
_ROUND_SHIFT, _HASH_PART = np.uint64(52), np.uint64((1 << 52) - 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


@cache
def _factors(count: int) -> np.ndarray:
    """Odd factors without any simple relation to each other."""
    return _mixed(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_STEP)) | np.uint64(1)


def shingle_set(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``text``.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text with fewer than ``width`` words has one shingle, the whole
    sequence; a text without words has none.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), np.uint64)
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k, factor in enumerate(_factors(width)):  # these keep the order of the words
        total += hashes[k : len(hashes) - width + 1 + k] * factor
    total = np.sort(_mixed(total))
    return total[np.r_[True, total[1:] != total[:-1]]]


def similarity_sketch(shingles: np.ndarray, size: int) -> np.ndarray:
    """``size`` coordinates for a non-empty set of shingle hashes.

    A coordinate is the round that filled it, followed by the smallest hash
    that the round brought.  As many rounds as are likely to be needed run
    at once; a round too many changes nothing, as earlier rounds are smaller.
    """
    sketch = np.full(size, _WRAP, np.uint64)
    low, turn = np.uint64(32), 0
    at_once = max(1, math.ceil(size * (math.log(size) + 3) / len(shingles)))
    while turn < size and (turn == 0 or sketch.max() == _WRAP):
        turns = np.arange(turn, min(size, turn + at_once), dtype=np.uint64)[:, None]
        hashed = _mixed(shingles[None, :] + (turns + np.uint64(1)) * np.uint64(_STEP))
        place = (hashed >> low) * np.uint64(size) >> low
        np.minimum.at(sketch, place.ravel().astype(np.intp), ((turns << _ROUND_SHIFT) | (hashed & _HASH_PART)).ravel())
        turn += at_once
    for place in np.flatnonzero(sketch == _WRAP):  # a last round for each coordinate that is still empty
        hashed = _mixed(shingles + np.uint64((size + int(place) + 1) * _STEP & _WRAP))
        sketch[place] = np.uint64(size + int(place)) << _ROUND_SHIFT | hashed.min() & _HASH_PART
    return sketch


def band_keys(sketch: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band; equal keys mean equal coordinates in the same band."""
    with_band = _mixed(sketch.reshape(bands, rows)) * _factors(rows)
    return _mixed(with_band.sum(axis=1, dtype=np.uint64) + np.arange(bands, dtype=np.uint64)).view(np.int64)


def banding(percent: int) -> tuple[int, int]:
    """Bands, and coordinates in each, that find pairs which share ``percent`` of 100 shingles."""
    similarity = min(max(percent, 1), 99) / 100
    for rows in range(BAND_ROWS, 0, -1):
        bands = math.ceil(-math.log(PAIRS_PER_MISS) / math.log1p(-(similarity**rows)))
        if bands * rows <= SKETCH_SIZE:
            break
    return bands, rows


def sketch_documents(docs: DataFrame, bands: int, rows: int, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, set_key, bands`` for each row of ``docs``.

    ``set_key`` is equal for equal shingle sets.  It and ``bands`` are null
    for a text without words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, banded = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                banded.append(band_keys(similarity_sketch(shingles, bands * rows), bands, rows) if len(shingles) else None)
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(banded, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "bands"])

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(run, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def neighbourhoods(sketches: DataFrame) -> DataFrame:
    """``node, root``: documents joined to others through chains of equal bands."""
    banded = sketches.select("doc_id", F.explode("bands").alias("band"))
    first = banded.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    edges = banded.join(first.where("first < last").drop("last"), "band").where("doc_id > first")
    return connected_components(edges.select("doc_id", "first").distinct())


def _linked(sets: list[np.ndarray], blocks: np.ndarray, percent: int) -> np.ndarray:
    """For each set the index of the first one that links connect it to.

    If there are two blocks, only links from one to the other count.
    """
    count, sizes = len(sets), np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(count), sizes)
    _, shingle, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[shingle] > 1
    owner, shingle = owner[shared], shingle[shared]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    column = np.cumsum(np.r_[0, shingle[1:] != shingle[:-1]]) if len(shingle) else shingle
    common = np.zeros((count, count), np.float64)
    width = 8192
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [start, start + width])
        part = np.zeros((count, int(column[hi - 1]) - start + 1), np.float32)
        part[owner[lo:hi], column[lo:hi] - start] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    union = sizes[:, None] + sizes[None, :] - common
    linked = 100 * common >= percent * union
    if blocks.min() != blocks.max():
        linked &= blocks[:, None] != blocks[None, :]
    label = np.arange(count)
    while True:
        least = np.minimum(label, np.where(linked, label[None, :], count).min(axis=1))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def confirmed_links(docs: DataFrame, groups: DataFrame, percent: int, width: int = SHINGLE_WORDS, block: int = BLOCK) -> DataFrame:
    """``a, b``: a spanning forest of the links among documents of one neighbourhood.

    ``groups`` is ``doc_id, root``.  Small neighbourhoods share a task.
    A large one is dealt into blocks, and each pair of blocks is a task of
    its own, so no task ever holds more than two blocks.
    """
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("members"))
    total = groups.count()
    shared_tasks = max(1, -(-total // block))
    parts = F.ceil(F.col("members") / F.lit(block)).cast("int")
    placed = (
        groups.join(sizes, "root")
        .withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            "doc_id",
            "root",
            "part",
            F.when(F.col("parts") == 1, F.pmod(F.xxhash64("root"), F.lit(shared_tasks))).otherwise(F.col("root")).alias("task"),
            F.when(F.col("parts") == 1, F.lit(-1)).otherwise(F.least("part", "other")).alias("low"),
            F.greatest("part", "other").alias("high"),
        )
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), width).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    wanted = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(groups.select("doc_id"), "doc_id", "left_semi")
    sets = wanted.mapInArrow(hashed, "doc_id long, shingles binary").dropDuplicates(["doc_id"])

    def verify(table: pa.Table) -> pa.Table:
        ids, roots = table.column("doc_id").to_numpy(), table.column("root").to_numpy()
        parts, shingles = table.column("part").to_numpy(), table.column("shingles")
        order = np.lexsort((ids, roots))
        ids, roots, parts = ids[order], roots[order], parts[order]
        starts = np.r_[0, np.flatnonzero(roots[1:] != roots[:-1]) + 1, len(roots)]
        found_a, found_b = [], []
        for start, end in zip(starts[:-1], starts[1:]):
            members = [np.frombuffer(shingles[int(i)].as_py(), np.uint64) for i in order[start:end]]
            label = _linked(members, parts[start:end], percent)
            moved = np.flatnonzero(label != np.arange(end - start))
            found_a.append(ids[start:end][moved])
            found_b.append(ids[start:end][label[moved]])
        return pa.table({"a": np.concatenate(found_a), "b": np.concatenate(found_b)})

    return placed.join(sets, "doc_id").groupBy("task", "low", "high").applyInArrow(verify, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = SHINGLE_WORDS) -> DataFrame:
    """Group the documents whose shingle sets are similar, directly or through others.

    Two documents are linked if ``100 * common shingles >= percent * all
    shingles``.  Returns ``doc_id, n_shingles, component_id, kept`` with one
    row per row of ``docs``: ``component_id`` is the smallest ``doc_id`` that
    links reach, and ``kept`` marks the document that bears it.

    Null texts, empty texts and texts of white space alone have no shingles
    and are linked with nothing.  Rows that repeat a ``doc_id`` with the same
    text get the same answer.  A null ``doc_id`` stays alone: its
    ``component_id`` is null and it is kept.  An empty table gives an empty
    result.  Other columns are ignored.
    """
    sketches = materialized(sketch_documents(in_small_batches(docs), *banding(percent), width))
    known = sketches.where(F.col("doc_id").isNotNull() & F.col("set_key").isNotNull())
    classes = known.groupBy("set_key").agg(F.min("doc_id").alias("first"))
    firsts = known.join(classes, "set_key").where("doc_id = first").dropDuplicates(["doc_id"])
    near = neighbourhoods(firsts)
    groups = materialized(near.select(F.col("node").alias("doc_id"), "root").unionByName(near.select(F.col("root").alias("doc_id"), "root").distinct()))
    roots = connected_components(confirmed_links(docs, groups, percent, width))
    classes = classes.join(roots, F.col("first") == F.col("node"), "left").select("set_key", F.coalesce("root", "first").alias("component_id"))
    return (
        sketches.drop("bands")
        .join(classes, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
