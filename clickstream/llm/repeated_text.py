"""Taking out passages that stand more than once in a corpus, to the byte.

A byte goes if a string of ``span`` bytes around it also begins somewhere else,
in the same text or another one.  Suffix arrays find such strings, but no array
over all texts would fit anywhere.  So texts are first cut where their content
says: every window of ``span`` bytes has an anchor, the 64 bytes in it (for a
span of 200) with the smallest hash, and neighbouring windows with the same
anchor are one piece.  Equal windows have equal anchors at the same place, so
only pieces with equal anchors need comparing:

* pieces that are equal as a whole are repeated as a whole;
* different pieces around one anchor are laid side by side, and a suffix array
  over them finds what they share (:mod:`clickstream.llm.suffix_array`);
* where more than ``BUCKET_PIECES`` different pieces share an anchor, as around
  a common phrase, each is compared with the first of them.  What this leaves
  open falls into smaller groups with longer anchors, and those that are still
  too large are divided again.  If some are left after ``DIVISIONS`` times,
  their windows are counted by their hashes, which needs no group of pieces in
  one place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from clickstream.llm.graphs import written
from clickstream.llm.suffix_array import common_prefixes, suffix_array

SPAN_BYTES = 200
BUCKET_PIECES = 1000
DIVISIONS = 8

# Long texts are cut into pieces this many windows at a time; places fit the low bits of a hash.
_WINDOWS = 1 << 20
_PLACE = np.uint64((1 << 24) - 1)
# Rows or symbols that are worked on together.
_TOGETHER = 1 << 16

_BYTE_HASHES = np.random.default_rng(64).integers(0, 1 << 63, 256, np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


# ------------------------------------------------------------------ pieces

def anchor_bytes(span: int) -> int:
    """The largest power of two that is at most a third of ``span``."""
    return 1 << (max(span // 3, 1).bit_length() - 1)


def _anchored(text: bytes, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where each piece's windows begin and end, where its anchor is, and the anchor's hash."""
    width = anchor_bytes(span)
    hashes = _BYTE_HASHES[np.frombuffer(text, np.uint8)]
    step = 1
    while step < width:
        hashes = (hashes[:-step] ^ (hashes[:-step] >> _SHIFT)) * _FACTOR + hashes[step:]
        step *= 2
    least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    choices, step = span - width + 1, 1
    while 2 * step <= choices:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if step < choices:
        least = np.minimum(least[: step - choices], least[choices - step :])
    begin = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    place = (least[begin] & _PLACE).astype(np.int64)
    return begin, np.append(begin[1:], len(least)), place, hashes[place]


_PIECES = "doc_id long, start long, length int, lead int, anchor long, kind long, times int"


def _pieces(text: bytes, span: int) -> Iterator[list[np.ndarray]]:
    """Columns of ``_PIECES`` after the first, for one text.

    Of pieces that the text itself repeats, the first one stands for all, and
    what they cover follows in rows without an anchor.
    """
    for offset in range(0, len(text) - span + 1, _WINDOWS):
        part = text[offset : offset + _WINDOWS + span - 1]
        begin, end, place, anchor = _anchored(part, span)
        length = end - begin + span - 1
        kind = np.array([xxhash.xxh3_64_intdigest(part[a : a + n]) for a, n in zip(begin.tolist(), length.tolist())], np.uint64)
        _, first, which, times = np.unique(kind, return_index=True, return_inverse=True, return_counts=True)
        own = [begin + offset, length, place - begin, anchor.view(np.int64), kind.view(np.int64)]
        yield [*(c[first] for c in own), np.minimum(times, 2)]
        again = np.flatnonzero(times[which] > 1)
        if len(again):
            starts, ends = begin[again], begin[again] + length[again]
            opens = np.concatenate([[True], starts[1:] > ends[:-1]])
            closes = np.append(opens[1:], True)
            covered = starts[opens]
            yield [covered + offset, ends[closes] - covered]


def _table(docs: list[int], parts: list[list[np.ndarray]]) -> pa.RecordBatch:
    """One batch of ``_PIECES``; what rows without an anchor lack is null."""
    sizes = [len(p[0]) for p in parts]
    missing = np.repeat([len(p) < 6 for p in parts], sizes)
    columns = [pa.array(np.repeat(np.array(docs, np.int64), sizes))]
    for i, kind in enumerate((np.int64, np.int32, np.int32, np.int64, np.int64, np.int32)):
        values = np.concatenate([p[i] if i < len(p) else np.zeros(n, kind) for p, n in zip(parts, sizes)]).astype(kind)
        columns.append(pa.array(values, mask=missing if i >= 2 else None))
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _PIECES.split(", ")])


def _all_pieces(texts: DataFrame, span: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, parts, rows = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for part in _pieces(text.as_py(), span):
                    docs.append(doc)
                    parts.append(part)
                    rows += len(part[0])
                if rows >= _TOGETHER:
                    yield _table(docs, parts)
                    docs, parts, rows = [], [], 0
        if parts:
            yield _table(docs, parts)

    return texts.where(F.octet_length("text") >= span).mapInArrow(run, _PIECES)


# ------------------------------------------------------------------ pieces around one anchor

_FOUND = "doc_id long, start long, length long"


def _side_by_side(bucket: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pieces of a bucket as rows of symbols, the columns at which these begin, and each row's first byte.

    Pieces are aligned at their anchor.  A symbol stands for neighbouring
    bytes at which the same pieces agree, so nothing is lost: two pieces share
    all of it or none.
    """
    lead = np.array([p["lead"] for p in bucket])
    shift = lead.max() - lead
    size = np.array([len(p["bytes"]) for p in bucket])
    rows = np.arange(len(bucket))[:, None]
    grid = np.repeat(256 + rows, (shift + size).max(), 1)
    for row, left, piece in zip(grid, shift, bucket):
        row[left : left + len(piece["bytes"])] = np.frombuffer(piece["bytes"], np.uint8)
    order = grid.argsort(0, kind="stable")
    ranked = np.take_along_axis(grid, order, 0)
    head = np.zeros_like(order)
    head[1:] = np.where(ranked[1:] != ranked[:-1], rows[1:], 0)
    like = np.empty_like(order)
    np.put_along_axis(like, order, np.take_along_axis(order, np.maximum.accumulate(head, 0), 0), 0)
    changes = np.flatnonzero((like[:, 1:] != like[:, :-1]).any(0)) + 1
    edges = np.concatenate([[0], changes, [grid.shape[1]]])
    return like[:, edges[:-1]] + len(bucket) * np.arange(len(edges) - 1), edges, shift


def shared_spans(buckets: list[list[dict]], span: int) -> pa.RecordBatch:
    """``doc_id, start, length`` of what pieces share with another of their bucket, if at least ``span`` bytes."""
    laid = [_side_by_side(b) for b in buckets]
    text, base = [], 1
    for symbols, _, _ in laid:
        text.append(np.pad(symbols + base, ((0, 0), (0, 1))).ravel())
        base += symbols.max() + 1
    text = np.concatenate(text).tolist()
    suffixes = suffix_array(text)
    common = np.array(common_prefixes(text, suffixes))
    most = np.empty_like(common)
    most[suffixes] = np.maximum(common, np.append(common[1:], 0))
    docs, starts, lengths, at = [], [], [], 0
    for bucket, (symbols, edges, shift) in zip(buckets, laid):
        rows, columns = symbols.shape
        number = np.arange(columns)
        best = most[at : at + rows * (columns + 1)].reshape(rows, -1)[:, :-1]
        at += rows * (columns + 1)
        end = edges[np.minimum(number + best, columns)]
        end = np.where(end - edges[:-1] >= span, end, 0)
        reached = np.maximum.accumulate(end, 1)
        new = end > np.pad(reached[:, :-1], ((0, 0), (1, 0)))
        row, column = np.nonzero(new)
        first = np.array([p["start"] for p in bucket])
        docs.append(np.array([p["doc_id"] for p in bucket])[row])
        starts.append((first - shift)[row] + edges[column])
        lengths.append(end[row, column] - edges[column])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in (docs, starts, lengths)], ["doc_id", "start", "length"])


def _shared_in_buckets(pieces: DataFrame, span: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, size = [], 0
        for batch in batches:
            for bucket in batch.column(0):
                buckets.append(bucket.as_py())
                size += 16 * len(buckets[-1])
                if size >= _TOGETHER:
                    yield shared_spans(buckets, span)
                    buckets, size = [], 0
        if buckets:
            yield shared_spans(buckets, span)

    buckets = pieces.groupBy("anchor").agg(F.collect_list(F.struct("doc_id", "start", "lead", "bytes")).alias("bucket"))
    return buckets.select("bucket").mapInArrow(run, _FOUND)


def common_part(piece: dict, other: dict) -> tuple[int, int]:
    """Where the bytes around its anchor that ``piece`` shares with ``other`` begin and end in it."""
    shift = piece["lead"] - other["lead"]
    low, high = max(0, shift), min(len(piece["bytes"]), len(other["bytes"]) + shift)
    own = np.frombuffer(piece["bytes"][low:high], np.uint8)
    differs = low + np.flatnonzero(own != np.frombuffer(other["bytes"][low - shift : high - shift], np.uint8))
    middle = np.searchsorted(differs, piece["lead"])
    return (differs[middle - 1] + 1 if middle else low), (differs[middle] if middle < len(differs) else high)


def _opened(group: int, piece: dict, first: dict, span: int) -> Iterator[tuple]:
    """``piece`` after a comparison with the first one around its anchor: rows of ``_OPENED``.

    A span that both share is found for both.  Every other window holds the
    nearest byte, on one side of the anchor, in which the two differ.  So do
    all windows equal to it, and the bytes from there to the anchor's other
    end are a longer anchor for them, within their ``group``.
    """
    if piece == first:
        return
    doc, start, lead, text = piece["doc_id"], piece["start"], piece["lead"], piece["bytes"]
    begin, end = common_part(piece, first)
    if end - begin >= span:
        yield None, doc, start + begin, end - begin, None, None
        yield None, first["doc_id"], first["start"] + begin - lead + first["lead"], end - begin, None, None
    last = len(text) - span
    anchor, seed = text[lead : lead + anchor_bytes(span)], group % (1 << 64)
    if begin > 0:
        left = text[: min(begin - 1, last) + span]
        yield xxhash.xxh3_64_intdigest(b"<" + text[begin - 1 : lead] + anchor, seed) >> 1, doc, start, len(left), lead, left
    inside = max(begin, end - span + 1)
    if end < len(text) and inside <= last:
        right = text[inside:]
        yield xxhash.xxh3_64_intdigest(b">" + text[lead : end + 1], seed) >> 1, doc, start + inside, len(right), lead - inside, right


_OPENED = "anchor long, doc_id long, start long, length long, lead int, bytes binary"


def _with_longer_anchors(pieces: DataFrame, span: int) -> DataFrame:
    """Pieces in smaller groups, and rows without an anchor for spans that are found on the way."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("lead", pa.int32()), ("bytes", pa.binary())])
        for batch in batches:
            rows = [row for members in zip(*(c.to_pylist() for c in batch.columns)) for row in _opened(*members, span)]
            yield pa.RecordBatch.from_pylist([dict(zip(fields.names, row)) for row in rows], fields)

    piece = F.struct("doc_id", "start", "lead", "bytes")
    firsts = pieces.groupBy("anchor").agg(F.min(piece).alias("first"))
    return pieces.select("anchor", piece.alias("piece")).join(firsts, "anchor").select("anchor", "piece", "first").mapInArrow(run, _OPENED)


def _shared_windows(pieces: DataFrame, span: int) -> DataFrame:
    """What :func:`shared_spans` gives, from the hashes of all windows; no pieces need to meet."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, start, piece in zip(*(c.to_pylist() for c in batch.columns)):
                windows = range(len(piece) - span + 1)
                digests = [xxhash.xxh3_128_digest(piece[i : i + span]) for i in windows]
                places = np.arange(start, start + len(windows))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(places), doc)), pa.array(places), pa.array(digests)], ["doc_id", "start", "window"])

    windows = written(pieces.select("doc_id", "start", "bytes").mapInArrow(run, "doc_id long, start long, window binary"))
    often = windows.groupBy("window").count().where("count > 1").select("window")
    return windows.join(often, "window").select("doc_id", "start", F.lit(span).cast("long").alias("length"))


# ------------------------------------------------------------------ texts

_KEPT = StructType().add("bytes", BinaryType()).add("n_removed", LongType()).add("n_spans", LongType())


@F.arrow_udf(_KEPT)
def _without(text: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without its spans, which are in order and may overlap."""
    rows = []
    for whole, covered in zip(text, spans):
        whole, kept, end, count = whole.as_py(), [], 0, 0
        for s in covered.as_py():
            if s["start"] > end or not count:
                kept.append(whole[end : s["start"]])
                count += 1
            end = max(end, s["start"] + s["length"])
        kept.append(whole[end:])
        left = b"".join(kept)
        rows.append({"bytes": left, "n_removed": len(whole) - len(left), "n_spans": count})
    return pa.array(rows, pa.struct([("bytes", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))


def repeated_spans(texts: DataFrame, span: int = SPAN_BYTES, bucket_pieces: int = BUCKET_PIECES) -> DataFrame:
    """``doc_id, start, length`` of repeated bytes in ``texts`` (``doc_id`` long, ``text`` binary); spans may overlap."""
    pieces = written(_all_pieces(texts, span))
    anchors = pieces.where("anchor IS NOT NULL").groupBy("anchor").agg(F.sum("times").alias("n")).where("n > 1").select("anchor")
    alike = written(pieces.join(anchors, "anchor"))
    kinds = written(
        alike.groupBy("anchor", "kind").agg(F.sum("times").alias("times"), F.min(F.struct("doc_id", "start", "length", "lead")).alias("piece"))
    )
    found = ["doc_id", "start", F.col("length").cast("long").alias("length")]
    inside = pieces.where("anchor IS NULL").select(*found)
    whole = alike.join(kinds.where("times > 1").select("anchor", "kind"), ["anchor", "kind"]).select(*found)
    different = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    bytes_ = F.substring("text", F.col("start").cast("int") + 1, F.col("length")).alias("bytes")
    compared = kinds.join(different, "anchor").select("anchor", "kinds", "piece.*").join(texts, "doc_id")
    fields = ["anchor", "kinds", "doc_id", "start", "lead"]
    compared = compared.select(*fields, bytes_)
    few = F.col("kinds") <= bucket_pieces
    small, large, firsts = [compared.where(few)], compared.where(~few), []
    for _ in range(DIVISIONS):
        opened = written(_with_longer_anchors(large, span))
        firsts.append(opened.where("anchor IS NULL").select(*found).distinct())
        groups = opened.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
        longer = opened.join(groups, "anchor").select(*fields, "bytes")
        small.append(longer.where(few))
        large = longer.where(~few)
        if groups.where(~few & F.col("anchor").isNotNull()).isEmpty():
            break
    parts = _shared_in_buckets(reduce(DataFrame.unionByName, small), span)
    often = _shared_windows(large, span)
    return reduce(DataFrame.unionByName, [inside, whole, *firsts, parts, often])


def without_repeats(docs: DataFrame, span: int = SPAN_BYTES, bucket_pieces: int = BUCKET_PIECES) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: each text without the bytes that are repeated.

    ``kept`` is binary, as a cut may go through a character.  ``n_spans``
    counts the gaps.  Null texts read as empty; texts shorter than ``span``
    stay whole.  Rows with the same ``doc_id`` must have the same text and
    count as copies of each other; rows without one stay whole and repeat
    nothing.  Further columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    named = texts.where("doc_id IS NOT NULL")
    spans = repeated_spans(named, span, bucket_pieces).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "length"))).alias("spans"))
    nothing = F.array().cast("array<struct<start:long,length:long>>")

    def cut(rows: DataFrame, covered: Column) -> DataFrame:
        kept = rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), _without("text", covered).alias("kept"))
        return kept.select("doc_id", "n_bytes", "kept.n_removed", "kept.n_spans", F.col("kept.bytes").alias("kept"))

    whole = cut(texts.where("doc_id IS NULL"), nothing)
    return cut(named.join(spans, "doc_id", "left"), F.coalesce("spans", nothing)).unionByName(whole)
