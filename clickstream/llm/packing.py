"""Packing tokenised documents into training sequences, best fit first.

Documents are cut into pieces no longer than a sequence.  The longest piece
goes first, always into the open sequence with the least room that still
holds it.  A segment tree over the possible amounts of room finds that
sequence in logarithmic time, however many are open.

Pieces are packed in groups of bounded size, side by side.  A group leaves at
most about one sequence partly filled while short pieces last, so a few
thousand sequences per group cost next to nothing.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickstream.llm.graphs import in_small_batches

SEQUENCE_TOKENS = 4096
END_ID = 1
# About 4,000 full sequences, packed in one task.
GROUP_TOKENS = 1 << 24
# Words whose ids a Python worker remembers, and how long they may be.
MEMORY_WORDS, MEMORY_CHARS = 500_000, 40

# Characters that str.split() takes for white space and the tokenizer doesn't.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def _byte_letters() -> dict[int, int]:
    """How byte-level vocabularies spell each byte as a printable character.

    Printable Latin-1 characters stand for themselves, the rest follow from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: b for b in plain} | {b: 256 + i for i, b in enumerate(rest)}


class WordIds(dict):
    """Little-endian 32-bit ids of white-space separated words, remembered.

    For tokenizers that drop white space and never join two words, the ids of
    a text are those of its words.  Plain words skip normalisation and go to
    the vocabulary's merges at once.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._merges = self._tokenizer.model
        self._letters = _byte_letters()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMORY_WORDS:
            self.clear()
        # some letters get a combining mark in lower case, which the tokenizer then splits off
        if word[-1] in ".," and word[:-1].isalpha() and word[:-1].lower().isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isascii() and word.isalpha():
            ids = self._packed([t.id for t in self._merges.tokenize(word.lower())])
        elif word.islower() and word.isalpha() and "À" <= max(word) <= "ſ":
            spelled = word.encode().decode("latin-1").translate(self._letters)
            ids = self._packed([t.id for t in self._merges.tokenize(spelled)])
        else:
            ids = self.whole(word)
        if len(word) <= MEMORY_CHARS:
            self[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return self._packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    def of_text(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(c in text for c in _SEPARATORS):
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.split()))


def token_pieces(
    docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """``doc_id, piece, start, length, ids``: each document's tokens and ``end_id``, cut to sequences.

    ``tokenizer`` is the path of a ``tokenizers`` file of the kind that drops
    white space; every executor must find it there.  ``ids`` holds
    little-endian unsigned 32-bit numbers.  Only documents longer than a
    sequence are cut.  A null or empty text has one piece, ``end_id`` alone.
    """
    docs = in_small_batches(docs)
    size = 4 * sequence_tokens
    path = os.fspath(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = WordIds(path)
        for batch in batches:
            docs_, pieces, ids = [], [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                whole = ids_of.of_text(text.as_py()) + end
                for piece, start in enumerate(range(0, len(whole), size)):
                    docs_.append(doc)
                    pieces.append(piece)
                    ids.append(whole[start : start + size])
            lengths = [len(x) // 4 for x in ids]
            starts = [p * sequence_tokens for p in pieces]
            columns = [
                pa.array(docs_, pa.int64()),
                pa.array(pieces, pa.int32()),
                pa.array(starts, pa.int64()),
                pa.array(lengths, pa.int64()),
                pa.array(ids, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


class RoomTree:
    """Open sequences by the room they have left, in a segment tree of counts."""

    def __init__(self, capacity: int) -> None:
        self.width = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.width)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        node = room + self.width
        while node:
            self.count[node] += 1
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return ``room, sequence`` with the least room of at least ``length``."""
        node = length + self.width
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.width:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.width
        while node:
            self.count[node] -= 1
            node >>= 1
        return room, self.open[room].pop()


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset for each length, which must be given in descending order."""
    rooms, opened = RoomTree(capacity), 0
    sequences, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        found = rooms.take_tightest(length)
        if found is None:
            found, opened = (capacity, opened), opened + 1
        room, sequence = found
        sequences[i], offsets[i] = sequence, capacity - room
        if room > length:
            rooms.add(room - length, sequence)
    return sequences, offsets


def pack(pieces: DataFrame, text_bytes: int, sequence_tokens: int = SEQUENCE_TOKENS, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Add ``sequence_id, offset`` to rows with a ``doc_id``, a ``piece`` and a ``length``.

    ``text_bytes`` is the size of the text behind the pieces; with at least a
    token for every 8 bytes and at most one for each, it sets the number of
    groups.  ``offset`` has no gaps from 0 within a sequence.  All columns of
    ``pieces`` travel through memory, so leave out the ids and join them
    later, or use :func:`sequences`.
    """
    groups = max(1, round(text_bytes / 4 / group_tokens))
    schema = pieces.drop("sequence_id", "offset").schema
    dealt = pieces.drop("sequence_id", "offset").withColumn(
        "_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int")
    )

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        group = table.column("_group")[0].as_py()
        found, offsets = best_fit(table.column("length").to_numpy(), sequence_tokens)
        return table.drop_columns("_group").append_column("sequence_id", pa.array(found * groups + group)).append_column("offset", pa.array(offsets))

    return dealt.groupBy("_group").applyInArrow(run, schema.add("sequence_id", "long").add("offset", "long"))


def training_sequences(
    docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID, group_tokens: int = GROUP_TOKENS
) -> DataFrame:
    """``sequence_id, ids, parts``: the finished sequences with all tokens of ``docs``.

    ``ids`` holds little-endian unsigned 32-bit numbers.  ``parts`` tells in
    order which piece of which document fills the sequence from which
    ``offset`` on.  All pieces of a sequence are in one group, so the ids
    travel once, with the lengths they are packed by.  Null and empty texts
    are packed as ``end_id`` alone, and repeated rows each time.
    """
    groups = max(1, round(text_size(docs) / 4 / group_tokens))
    pieces = token_pieces(docs, tokenizer, sequence_tokens, end_id)
    part = ["doc_id", "piece", "start", "length", "offset"]

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        group = table.column("_group")[0].as_py()
        found, offsets = best_fit(table.column("length").to_numpy(), sequence_tokens)
        order = np.lexsort((offsets, found))
        found = found[order]
        starts = np.r_[0, np.flatnonzero(found[1:] != found[:-1]) + 1, len(found)]
        ids = table.column("ids")
        whole = [b"".join(ids[int(i)].as_py() for i in order[a:b]) for a, b in zip(starts[:-1], starts[1:])]
        placed = table.drop_columns(["ids", "_group"]).append_column("offset", pa.array(offsets)).take(pa.array(order))
        parts = pa.StructArray.from_arrays([placed.column(c).combine_chunks() for c in part], part)
        columns = [pa.array(found[starts[:-1]] * groups + group), pa.array(whole, pa.binary()), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), parts)]
        return pa.Table.from_arrays(columns, ["sequence_id", "ids", "parts"])

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    kinds = "doc_id:long,piece:int,start:long,length:long,offset:long"
    return dealt.groupBy("_group").applyInArrow(run, f"sequence_id long, ids binary, parts array<struct<{kinds}>>")


def text_size(docs: DataFrame) -> int:
    """UTF-8 bytes of all texts."""
    return docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]


def pack_documents(
    docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Where each piece of each document goes: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    ``ids_crc32`` is the check sum of the piece's ids.  Null and empty texts
    are packed as ``end_id`` alone; repeated rows are packed each time; an
    empty table needs no sequence.  Other columns are ignored.
    """
    pieces = token_pieces(docs, tokenizer, sequence_tokens, end_id)
    summed = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(summed, text_size(docs), sequence_tokens)


def sequences(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the finished sequences, from pieces with ids and their places."""
    parts = placed.select("doc_id", "piece", "sequence_id", "offset").join(pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"])
    gathered = parts.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda whole, part: F.concat(whole, part["ids"]))
    return gathered.select("sequence_id", joined.alias("ids"))
