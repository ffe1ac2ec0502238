"""SentencePiece ids for documents of any length, and their text back.

A document is encoded in chunks, side by side, and the ids are those that the
whole text would get.  A token may cross from one chunk into the next, so
each chunk first works out, for every token that could reach into it, which
tokens could lead out of it: a matrix in max-plus algebra, with 0 for a way
through and minus infinity for none.  The matrices of a document are combined
in order, which is associative, and leave one state at each boundary.  Then
every chunk is traced back on its own between its two states.

The vocabularies meant here merge pairs of pieces by rank.  A row of tokens
is what merging gives if, and only if, merging leaves each two neighbours as
they are, which is what a "way" is made of.  No piece joins a letter to a
space after it, so a space also ends every doubt about what came before.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clickstream.llm.graphs import in_small_batches

CHUNK_CHARS = 32_768
# Units whose ids a Python worker remembers, and how long they may be.
MEMORY_WORDS, MEMORY_CHARS = 100_000, 40
# Serialised settings that follow the file's own: text is taken as it is, without a space in front.
_AS_IS = b"\x1a\x02\x18\x00"
_SPACE = "▁"
# A token that ends before the text starts; any token may follow it.
_START = ""
_UNIT = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+$")
_BOUNDARY = re.compile(f"(?<=[^{_SPACE}])(?={_SPACE})")

State = tuple[str, int]  # a token and how many of its characters lie behind the boundary


class Vocabulary:
    """Merging, the pieces, and which of them may stand side by side."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            self.processor = SentencePieceProcessor(model_proto=file.read() + _AS_IS)
        size = self.processor.get_piece_size()
        special = {i for i in range(size) if self.processor.is_control(i) or self.processor.is_unknown(i) or self.processor.is_byte(i)}
        self.pieces = {self.processor.id_to_piece(i) for i in range(size) if i not in special}
        self.longest = max(map(len, self.pieces))
        self.units: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def ids(self, text: str) -> bytes:
        """Ids of a text that starts and ends where no token can cross."""
        units = self.units
        found = []
        for unit in _UNIT.findall(text):
            ids = units.get(unit)
            if ids is None:
                if len(units) >= MEMORY_WORDS:
                    units.clear()
                ids = np.array(self.processor.encode(unit), "<u4").tobytes()
                if len(unit) <= MEMORY_CHARS:
                    units[unit] = ids
            found.append(ids)
        return b"".join(found)

    def neighbours(self, a: str, b: str) -> bool:
        """Whether merging leaves ``a`` and ``b`` as two tokens."""
        if a == _START or a not in self.pieces or b not in self.pieces:
            return True
        known = self.pairs.get((a, b))
        if known is None:
            if len(self.pairs) >= MEMORY_WORDS:
                self.pairs.clear()
            known = self.pairs[a, b] = self.processor.encode(a + b, out_type=str) == [a, b]
        return known

    def ways(self, text: str, first: State) -> dict[int, str]:
        """For each place in ``text`` that can be reached, the one token that ends there."""
        token, begin = first
        ends = {begin: token}
        for end in range(begin + 1, len(text) + 1):
            for start in range(max(begin, end - self.longest), end):
                before, piece = ends.get(start), text[start:end]
                if before is not None and (piece in self.pieces or end - start == 1) and self.neighbours(before, piece):
                    ends[end] = piece
                    break
        return ends


class Chunk:
    """A stretch of a document with the characters around it that its tokens may reach."""

    def __init__(self, vocabulary: Vocabulary, left: str, body: str, right: str) -> None:
        self.v, self.left, self.body, self.right = vocabulary, left, body, right
        cuts = [m.start() for m in _BOUNDARY.finditer(left[-1:] + body)]
        cuts = [c - len(left[-1:]) for c in cuts]
        self.first, self.last = (cuts[0], cuts[-1]) if cuts else (None, None)

    def entries(self) -> list[State]:
        """Every token that could reach the start of the chunk or beyond it."""
        if not self.left:
            return [(_START, 0)]
        found = []
        for back in range(1, min(len(self.left), self.v.longest) + 1):
            for reach in range(0, min(len(self.body), self.v.longest - back) + 1):
                token = self.left[len(self.left) - back :] + self.body[:reach]
                if token in self.v.pieces or len(token) == 1:
                    found.append((token, reach))
        return found

    def exits(self, state: State) -> list[State]:
        """Where the tokens that follow ``state`` can cross the end of the chunk."""
        end = len(self.body)
        return [(t, at - end) for at, t in self.v.ways(self.body + self.right, state).items() if at >= end and at - len(t) < end]

    def matrix(self) -> list[tuple[State, State]]:
        """All pairs of an entry and an exit with a way between them."""
        if self.first is None:
            return [(a, b) for a in self.entries() for b in self.exits(a)]
        ahead = [a for a in self.entries() if self.first >= a[1] and self.first in self.v.ways(self.body[: self.first], a)]
        return [(a, b) for a in ahead for b in self.exits((_START, self.last))]

    def traced(self, entry: State, exit_: State) -> bytes:
        """Ids of the tokens that start in the chunk."""
        if self.first is None:
            return self._back(entry, len(self.body) + exit_[1])
        return (
            self._back(entry, self.first)
            + self.v.ids(self.body[self.first : self.last])
            + self._back((_START, self.last), len(self.body) + exit_[1])
        )

    def _back(self, state: State, end: int) -> bytes:
        text = (self.body + self.right)[:end]
        ends, tokens = self.v.ways(text, state), []
        while end > state[1]:
            tokens.append(ends[end])
            end -= len(ends[end])
        ids = [i for token in reversed(tokens) for i in ([self.v.processor.piece_to_id(token)] if token in self.v.pieces else self.v.processor.encode(token))]
        return np.array(ids, "<u4").tobytes()


def boundary_states(matrices: list[list[tuple[State, State]]]) -> list[State]:
    """The state before each chunk and after the last, from the chunks' matrices in order."""
    reached = [{(_START, 0)}]
    for matrix in matrices:
        reached.append({b for a, b in matrix if a in reached[-1]})
    state = next(s for s in reached[-1] if s[1] == 0)
    states = [state]
    for matrix, before in zip(reversed(matrices), reversed(reached[:-1])):
        state = next(a for a, b in matrix if b == state and a in before)
        states.append(state)
    return states[::-1]


_STATE = "struct<token:string,reach:int>"


def _chunks(docs: DataFrame, chunk_chars: int) -> DataFrame:
    """Chunks of each different text, with 64 characters on either side."""
    around = 64
    whole = docs.withColumn("spaced", F.concat(F.lit(_SPACE), F.translate("text", " ", _SPACE)))
    starts = F.sequence(F.lit(0), F.length("spaced") - 1, F.lit(chunk_chars))
    cut = whole.select("text_key", "spaced", F.posexplode(starts).alias("chunk", "start"))
    left = F.least(F.col("start"), F.lit(around))
    return cut.select(
        "text_key",
        "chunk",
        F.substring("spaced", F.col("start") - left + 1, left).alias("left"),
        F.substring("spaced", F.col("start") + 1, F.lit(chunk_chars)).alias("body"),
        F.substring("spaced", F.col("start") + chunk_chars + 1, F.lit(around)).alias("right"),
    ).dropDuplicates(["text_key", "chunk"])


def encoded(docs: DataFrame, model: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``doc_id, text_crc32, ids`` for every row: ids as little-endian 32-bit numbers.

    ``model`` is the path of a SentencePiece file of the merging kind that
    every executor finds there.  Null and empty texts have no ids.  Longer
    documents than ``chunk_chars`` are encoded in chunks, each different text
    once.  Repeated rows and rows without a ``doc_id`` come back like all
    others.  An empty table gives an empty result, and other columns are
    ignored.
    """
    path = os.fspath(model)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = in_small_batches(docs).select(F.col("doc_id").cast("long"), text.alias("text"), F.crc32(text.cast("binary")).alias("text_crc32"))
    is_long = F.length("text") >= chunk_chars

    @F.pandas_udf("binary")
    def whole(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = Vocabulary(path)
        for batch in batches:
            yield pd.Series([vocabulary.ids(_SPACE + t.replace(" ", _SPACE)) if t else b"" for t in batch], dtype=object)

    @F.pandas_udf(f"array<struct<a:{_STATE},b:{_STATE}>>")
    def matrix(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        vocabulary = Vocabulary(path)
        for batch in batches:
            found = [Chunk(vocabulary, *chunk).matrix() for chunk in zip(*batch)]
            yield pd.Series([[{"a": _named(a), "b": _named(b)} for a, b in pairs] for pairs in found], dtype=object)

    def scan(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        pairs = [[((p["a"]["token"], p["a"]["reach"]), (p["b"]["token"], p["b"]["reach"])) for p in m] for m in table.column("matrix").to_pylist()]
        states = boundary_states(pairs)
        flat = {"entry": states[:-1], "exit": states[1:]}
        kept = {c: table.column(c) for c in key}
        kept |= {f"{side}_{part}": [s[i] for s in found] for side, found in flat.items() for i, part in enumerate(("token", "reach"))}
        return pa.table(kept).cast(pa.schema([*[(c, table.schema.field(c).type) for c in key], ("entry_token", pa.string()), ("entry_reach", pa.int32()), ("exit_token", pa.string()), ("exit_reach", pa.int32())]))

    @F.pandas_udf("binary")
    def traced(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        vocabulary = Vocabulary(path)
        for batch in batches:
            yield pd.Series([Chunk(vocabulary, *c[:3]).traced((c[3], c[4]), (c[5], c[6])) for c in zip(*batch)], dtype=object)

    key = ["text_key", "chunk"]
    long = rows.where(is_long).withColumn("text_key", F.sha2("text", 256))
    chunks = _chunks(long, chunk_chars)
    states = (
        chunks.select(*key, matrix("left", "body", "right").alias("matrix"))
        .groupBy("text_key")
        .applyInArrow(scan, "text_key string, chunk int, entry_token string, entry_reach int, exit_token string, exit_reach int")
    )
    parts = chunks.join(states, key).select(
        *key, traced.asNondeterministic()("left", "body", "right", "entry_token", "entry_reach", "exit_token", "exit_reach").alias("ids")
    )
    joined = parts.groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
    ids = F.unhex(F.array_join(F.transform("parts", lambda p: F.hex(p["ids"])), ""))
    short = rows.where(~is_long).select("doc_id", "text_crc32", whole.asNondeterministic()("text").alias("ids"))
    found = long.select("doc_id", "text_crc32", "text_key").join(joined.select("text_key", ids.alias("ids")), "text_key")
    return short.unionByName(found.drop("text_key"))


def _named(state: State) -> dict:
    return {"token": state[0], "reach": state[1]}


def decoded(ids: Column, model: str) -> Column:
    """The text of ``ids``; the inverse of :func:`encoded`, but for U+2581, which comes back as a space."""
    path = os.fspath(model)

    @F.pandas_udf("string")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        processor = SentencePieceProcessor(model_file=path)
        spelled = [
            bytes([int(processor.id_to_piece(i)[1:-1], 16)]) if processor.is_byte(i) else processor.id_to_piece(i).replace(_SPACE, " ").encode()
            for i in range(processor.get_piece_size())
        ]
        for batch in batches:
            texts = (b"".join(map(spelled.__getitem__, np.frombuffer(x, "<u4").tolist())) for x in batch)
            yield pd.Series([t[1:].decode("utf-8", "replace") for t in texts], dtype=object)

    return read(ids)
