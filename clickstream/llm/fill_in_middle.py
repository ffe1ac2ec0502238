"""Fill-in-the-middle training texts, cut at line ends.

A text is cut in three at ends of lines, and the parts are put in another
order, so that a model learns to write a middle that fits what stands around
it.  The places of the cuts follow from the document's key alone.

Finding the end of the k-th line is a select over the UTF-8 bytes.  They are
read as 64-bit words, eight bytes at a time: arithmetic on a whole word marks
its bytes that end a line, a bit count gives the marks in each word, a search
in their running total finds the word, and clearing marks finds the byte.  All
texts of a batch are done at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from clickstream.llm.expressions import given

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7

_ONES = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)
_LOW = ~_HIGH
_NEW_LINES = np.uint64(ord("\n")) * _ONES
_ONE, _EIGHT = np.uint64(1), np.uint64(8)


class Marks:
    """Marked bytes, as the high bits of 64-bit words, with their running count."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    def rank(self, place: np.ndarray) -> np.ndarray:
        """How many marks stand before each byte ``place``."""
        inside = (_ONE << (_EIGHT * (place % 8).astype(np.uint64))) - _ONE
        word = place // 8
        return self.before[word] + np.bitwise_count(self.words[word] & inside)

    def select(self, number: np.ndarray) -> np.ndarray:
        """The byte that holds each mark ``number``, counted from 1."""
        word = np.searchsorted(self.before, number) - 1
        left = number - self.before[word] - 1
        marks = self.words[word]
        for earlier in range(7):
            marks = np.where(left > earlier, marks & (marks - _ONE), marks)
        below = (marks & (~marks + _ONE)) - _ONE
        return 8 * word + np.bitwise_count(below) // 8


def _words(data: pa.Buffer | None) -> np.ndarray:
    """Bytes as little-endian words, with at least one byte to spare at the end."""
    size = data.size if data else 0
    padded = np.zeros(size // 8 + 1, "<u8")
    if size:
        padded.view(np.uint8)[:size] = np.frombuffer(data, np.uint8)
    return padded


def _line_ends(words: np.ndarray) -> np.ndarray:
    """Marks at the bytes that are a newline."""
    other = words ^ _NEW_LINES
    return ~(((other & _LOW) + _LOW) | other) & _HIGH


def _inner_bytes(words: np.ndarray) -> np.ndarray:
    """Marks at the bytes that go on with a character begun before."""
    return words & ~(words << _ONE) & _HIGH


@F.arrow_udf(StructType().add("lines", LongType()).add("prefix_chars", LongType()).add("middle_chars", LongType()))
def _cut(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Lines of each text and the characters before and between its cuts; the draws pick the cuts."""
    text = text.cast(pa.large_binary())
    _, offsets, data = text.buffers()
    edges = np.frombuffer(offsets, np.int64)[text.offset : text.offset + len(text) + 1]
    start, end = edges[:-1], edges[1:]
    words = _words(data)
    ends, inner = Marks(_line_ends(words)), Marks(_inner_bytes(words))
    before = ends.rank(start)
    closed = ends.rank(end) - before
    unclosed = (end > start) & (words.view(np.uint8)[end - 1] != ord("\n"))
    lines = closed + unclosed

    def characters(units: np.ndarray) -> np.ndarray:
        found = (units > 0) & (units <= closed)
        place = np.where(units > closed, end, start)
        place[found] = ends.select((before + units)[found]) + 1
        return place - start - (inner.rank(place) - inner.rank(start))

    picks = [draw.to_numpy(zero_copy_only=False) % (lines + 1) for draw in (first, second)]
    prefix = characters(np.minimum(*picks))
    middle = characters(np.maximum(*picks)) - prefix
    return pa.StructArray.from_arrays([pa.array(lines), pa.array(prefix), pa.array(middle)], ["lines", "prefix_chars", "middle_chars"])


def _draw(digest: Column, number: int) -> Column:
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def rearranged(text: Column, key: Column, percent: int = 100, suffix_first_percent: int = 50, seed: int = SEED) -> Column:
    """``struct<lines, form, prefix_chars, middle_chars, text>``: the text with its middle last.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``: ``percent`` of the texts are rearranged, of these
    ``suffix_first_percent`` as ``spm``.  A text that is empty or null, or
    holds one of the markers, stays plain; null reads as empty.  A part may be
    empty.  Equal keys with equal texts are cut alike; a null key is one more
    key.
    """
    text = F.coalesce(text, F.lit(""))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    digest = F.sha2(name.cast("binary"), 256)
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when((text == "") | marked | (_draw(digest, 2) % 100 >= percent), "plain")
        .when(_draw(digest, 3) % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )

    def built(cut: Column) -> Column:
        prefix_chars, middle_chars = cut["prefix_chars"].cast("int"), cut["middle_chars"].cast("int")
        prefix = F.substring(text, F.lit(1), prefix_chars)
        middle = F.substring(text, prefix_chars + 1, middle_chars)
        suffix = F.substring(text, prefix_chars + middle_chars + 1, F.length(text))
        moved = F.when(form == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)).when(
            form == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)
        )
        return F.struct(
            cut["lines"].alias("lines"),
            form.alias("form"),
            F.when(form != "plain", cut["prefix_chars"]).alias("prefix_chars"),
            F.when(form != "plain", cut["middle_chars"]).alias("middle_chars"),
            F.coalesce(moved, text).alias("text"),
        )

    return given(_cut(text, _draw(digest, 0), _draw(digest, 1)), built)


def restored(text: Column, form: Column) -> Column:
    """The text that :func:`rearranged` was given, from its ``text`` and ``form`` alone."""

    def joined(parts: Column) -> Column:
        return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))

    return F.when(form == "plain", text).otherwise(given(F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}"), joined))
