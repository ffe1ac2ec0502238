"""Removing lines that repeat an earlier line, exactly or but for one word.

The earliest occurrence of a line stays, all later ones go, however short.
Blank lines stay, as they part paragraphs.  Two longer lines also count as
the same if one word was replaced, added or taken away.  To find
those without comparing pairs, each line emits its *deletion neighbourhood*:
a hashed key for the line without its first word, without its second, and so
on.  Lines that are one edit apart have a key in common.  Per key only the
earliest line matters, so a very common line costs no more than a rare one.
The edit is then verified on the words themselves.

Most lines have no neighbour at all.  One edit leaves the first or the second
half of a line as it was, so only lines that share a half with another line
emit their neighbourhood; no match is lost.

Everything here is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstream.llm.expressions import given
from clickstream.llm.graphs import materialized

# Shorter lines must be equal; one word is too much of them.
MIN_WORDS_FOR_EDIT = 10
# A side of a join with at most so many bytes is sent whole to every executor.
BROADCAST_BYTES = 64 << 20
# What a row of keys and places takes.
_ROW_BYTES = 64
# How the keys of two lines that are one edit apart go together: the roles of a pair add up to 0 or 3.
_HOLE, _CUT, _WHOLE = 0, 1, 2


def _sent_whole(rows: DataFrame, more_bytes: Column | None = None, limit: int = BROADCAST_BYTES) -> DataFrame:
    """A materialised side of a join, marked for broadcast if it is small; ``more_bytes`` is what arrays in it take."""
    rows = materialized(rows)
    size = F.sum(_ROW_BYTES + (F.lit(0) if more_bytes is None else more_bytes))
    return F.broadcast(rows) if (rows.agg(size).first()[0] or 0) <= limit else rows


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, line_no, line`` for every line; a document is its id and text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    return rows.withColumn("line_key", F.struct(F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b")))


def _halves(w: Column) -> Column:
    """Keys of the halves one of which survives any single edit."""
    n = F.size(w)
    cuts = F.array_distinct(F.array(F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int")))
    first = F.transform(cuts, lambda h: F.xxhash64(F.lit("first"), F.slice(w, F.lit(1), h)))
    last = F.transform(
        F.array_distinct(F.array(n - F.floor(n / 2).cast("int"), n - 1 - F.floor((n - 1) / 2).cast("int"))),
        lambda h: F.xxhash64(F.lit("last"), F.slice(w, n - h + 1, h)),
    )
    return F.when(n >= MIN_WORDS_FOR_EDIT, F.concat(first, last))


def _neighbourhood(w: Column) -> Column:
    """Keys of ``w`` without each of its words, and of ``w`` itself.

    A key is a sum over the words with their places.  ``_HOLE`` keys leave a
    gap where the word stood and match each other: the lines differ in that
    word.  In a ``_CUT`` key the words behind the gap have moved up by one
    place, so it matches the ``_WHOLE`` key of a line that lacks the word.
    """
    # 40 bits each, so that no line is long enough for the sum to overflow
    small = lambda *of: F.shiftrightunsigned(F.xxhash64(*of), 24)
    total = lambda values: F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)
    n = F.size(w)

    def key(role: int, value: Column) -> Column:
        return F.struct(value.alias("key"), F.lit(role).cast("byte").alias("role"))

    def keys(placed: Column, moved: Column) -> Column:
        def all_of(s: Column) -> Column:
            holes = F.transform(placed, lambda h, i: key(_HOLE, F.xxhash64(n, i, s - h)))
            return F.concat(holes, F.array(key(_WHOLE, F.xxhash64(n, s))))

        def cuts(first: Column) -> Column:
            # from one gap to the next, the word before it moves back and the one behind it drops out
            start = F.struct(F.array(first).alias("sums"), first.alias("last"))
            steps = F.zip_with(F.slice(placed, F.lit(1), n - 1), F.slice(moved, F.lit(2), n - 1), lambda a, b: a - b)
            grown = lambda seen, step: F.struct(F.concat(seen["sums"], F.array(seen["last"] + step)).alias("sums"), (seen["last"] + step).alias("last"))
            return F.transform(F.aggregate(steps, start, grown, lambda seen: seen["sums"]), lambda s: key(_CUT, F.xxhash64(n - 1, s)))

        return F.concat(given(total(placed), all_of), F.array_distinct(given(total(moved) - moved[0], cuts)))

    return given(F.transform(w, lambda x, i: small(x, i)), lambda placed: given(F.transform(w, lambda x, i: small(x, i - 1)), lambda moved: keys(placed, moved)))


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether at most one word was replaced, added or taken away between two arrays of words."""

    def rest(p: Column) -> Column:
        tail = lambda w, skip: F.slice(w, p + skip, F.greatest(F.size(w) - p - skip + 1, F.lit(0)))
        return (
            F.when(F.size(a) == F.size(b), tail(a, 1) == tail(b, 1))
            .when(F.size(a) == F.size(b) + 1, tail(a, 1) == tail(b, 0))
            .when(F.size(a) + 1 == F.size(b), tail(a, 0) == tail(b, 1))
            .otherwise(F.lit(False))
        )

    shorter = F.least(F.size(a), F.size(b))
    differs = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True)
    return given(F.when(differs == 0, shorter + 1).otherwise(differs).cast("int"), rest)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, line_nos``: the lines of each document that repeat an earlier one.

    Lines are in the order of ``doc_id`` and place in the document.
    """
    lines = _lines(docs)
    spoken = lines.where(F.col("line").rlike(r"\S")).withColumn("w", F.split("line", " "))
    place = F.struct("doc_id", "line_no")
    seen = spoken.select("line_key", place.alias("place"), _halves(F.col("w")).alias("halves"))
    distinct = materialized(
        seen.groupBy("line_key").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("times"), F.first("halves").alias("halves"))
    )
    halves = distinct.select("line_key", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("lines")).where("lines > 1")
    candidates = halves.join(shared, "half", "left_semi").select("line_key").distinct()
    firsts = _sent_whole(distinct.join(candidates, "line_key").select("line_key", "first"))
    close = materialized(
        spoken.join(firsts, "line_key").where(place == F.col("first")).select("line_key", "first", "w").dropDuplicates(["line_key"])
    )

    keys = close.select("line_key", "first", F.explode(_neighbourhood(F.col("w"))).alias("n")).select("line_key", "first", "n.*")
    earliest = keys.groupBy("key", "role").agg(F.min(F.struct("first", "line_key")).alias("earlier"))
    proposed = (
        keys.withColumn("role", F.when(F.col("role") != _HOLE, _CUT + _WHOLE - F.col("role")).otherwise(_HOLE).cast("byte")).join(earliest, ["key", "role"])
        .where(F.col("earlier.first") < F.col("first"))
        .select("line_key", F.col("earlier.line_key").alias("earlier"))
        .distinct()
    )
    words = close.select("line_key", "w")
    other = close.select(F.col("line_key").alias("earlier"), F.col("w").alias("v"))
    edited = proposed.join(words, "line_key").join(other, "earlier").where(one_edit_apart(F.col("w"), F.col("v"))).select("line_key").distinct()

    gone = distinct.join(edited.withColumn("edited", F.lit(True)), "line_key", "left").where("edited or times > 1")
    gone = _sent_whole(gone.select("line_key", "first", F.coalesce("edited", F.lit(False)).alias("edited")))
    repeats = spoken.select("doc_id", "text_hash", "line_no", "line_key").join(gone, "line_key").where(F.col("edited") | (place > F.col("first")))
    return repeats.groupBy("doc_id", "text_hash").agg(F.collect_set("line_no").alias("line_nos"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with lines taken out of ``text`` that repeat an earlier line.

    A document that loses all its lines that hold anything is dropped.  Documents that had
    nothing to lose stay, null and empty texts included.  Rows that repeat
    both ``doc_id`` and text are one document and keep the same lines.  A null
    ``doc_id`` loses nothing.  ``n_chars`` is brought up to date if there is one.
    Other columns stay, and an empty table stays empty.
    """
    gone = repeated_lines(docs).select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "line_nos")
    gone = _sent_whole(gone, 4 * F.size("line_nos"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    joined = rows.join(gone, (F.col("row.doc_id") == F.col("id")) & (F.xxhash64(text) == F.col("hash")), "left")
    left = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(F.col("line_nos"), i)), "\n")
    lost = F.col("line_nos").isNotNull()
    cleaned = joined.withColumn("row", F.col("row").withField("text", F.when(lost, left).otherwise(F.col("row.text"))))
    kept = cleaned.where(~lost | F.col("row.text").rlike(r"\S")).select("row.*")
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept
