"""Quality rules from how a public vocabulary splits a text.

Text that a vocabulary was made for splits into few, long and varied tokens.
Shouting, symbol noise, lists of fragments and wrongly decoded bytes split
into more, shorter or fewer different ones.  For each document this module
measures characters per token, the share of tokens that stand for single
bytes, and the entropy of the tokens, and rejects what lies outside the band
of the document's language.

The bands come from all documents of a language.  They narrow with the
length of a document, as a mean over many tokens varies less.  The band of a
language with few documents is drawn towards that of all languages together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clickstream.llm.graphs import in_small_batches, materialized

# Half width of a band in standard deviations, estimated from quartiles.
BAND_WIDTH = 4.5
# How far the share of single-byte tokens may lie above the language's median.
BYTE_MARGIN = 0.2
# Languages differ from all languages together by up to this share of characters per token.
LANGUAGE_MARGIN = 0.2
# Where documents are few, the band of all languages counts as much as this many in each language: its middle,
# and its width, which takes more documents to tell. Ordinary prose counts as this many in all languages.
MIDDLE_WEIGHT, WIDTH_WEIGHT, PROSE_WEIGHT = 20, 100, 10
# The slope of entropy over length is learned from documents of different lengths; ordinary prose counts as
# this many documents twice or half as long as the others.
SLOPE_WEIGHT = 50
# Ordinary prose before any document is seen: characters per token, single-byte share, a low line of entropy
# over log2 of the tokens, and the standard deviations of both, for one token and for one text.
PROSE = {"chars": 3.0, "bytes": 0.0, "slope": 0.2, "base": 4.7, "chars_spread": 2.0, "entropy_middle": 0.0, "entropy_spread": 0.2}
# Bands of up to this many languages are sent to all tasks; each takes under 200 bytes.
BROADCAST_LANGUAGES = 50_000
# Basic rules: too few words, or more than this share of them in repeated windows of three.
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
# Words whose tokens a Python worker remembers, and how long they may be.
MEMORY_WORDS, MEMORY_CHARS = 100_000, 40

_MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, chars_per_token double, byte_share double, entropy double"
)
_WHITE = " \t\n\x0b\x0c\r"


class WordPieces(dict):
    """Ids of white-space separated words as little-endian 32-bit numbers, remembered."""

    def __init__(self, processor: SentencePieceProcessor) -> None:
        super().__init__()
        self._processor = processor

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMORY_WORDS:
            self.clear()
        ids = np.array(self._processor.encode(word), "<u4").tobytes()
        if len(word) <= MEMORY_CHARS:
            self[word] = ids
        return ids


def repeated_words(words: list) -> int:
    """Words that lie in a window of three that is there twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    seen: set = set()
    again = {w for w in windows if w in seen or seen.add(w)}
    if not again:
        return 0
    found = np.fromiter(map(again.__contains__, windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : k + len(found)] |= found
    return int(covered.sum())


def entropy_bits(ids: np.ndarray) -> float:
    ids = np.sort(ids)
    counts = np.diff(np.flatnonzero(np.r_[True, ids[1:] != ids[:-1], True]))
    return float(np.log2(len(ids)) - (counts * np.log2(counts)).sum() / len(ids))


def measured(text: Column, vocabulary: str) -> Column:
    """A struct of counts and token measures of ``text``; null counts as empty.

    ``vocabulary`` is the path of a SentencePiece model that every executor
    finds there.  Words are tokenised one by one.  The token measures are null
    for a text without words.
    """
    path = os.fspath(vocabulary)

    @F.pandas_udf(_MEASURES)
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        processor = SentencePieceProcessor(model_file=path)
        single_byte = np.array([processor.is_byte(i) for i in range(processor.get_piece_size())])
        pieces = WordPieces(processor)
        for batch in batches:
            rows = []
            for text in batch:
                text = text or ""
                words = text.encode("utf-8", "replace").split()
                lines = [line for line in text.split("\n") if line.strip(_WHITE)]
                row = [
                    len(words),
                    len(text) - sum(map(text.count, _WHITE)),
                    sum(map(text.count, "#*$%&|<>")),
                    len(lines) - len(set(lines)),
                    repeated_words(words),
                ]
                ids = np.frombuffer(b"".join(map(pieces.__getitem__, text.split())), "<u4")
                if len(ids):
                    row += [len(ids), row[1] / len(ids), float(single_byte[ids].mean()), entropy_bits(ids)]
                else:
                    row += [0, None, None, None]
                rows.append(row)
            yield pd.DataFrame(rows, columns=[field.split()[0] for field in _MEASURES.split(", ")])

    return measure.asNondeterministic()(text)  # else the optimizer may repeat it for each use


def base_failed(m: Column) -> Column:
    """Too short, or mostly repetition."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def language_bands(measures: DataFrame) -> DataFrame:
    """One row per language with its band, from rows of ``language, m``.

    Only documents that pass the basic rules count.  A band lies between what
    the language's own documents say and the band of all languages together,
    nearer to the former the more documents there are; that of all languages
    is drawn towards ``PROSE`` in the same way.  So every size of corpus and
    language has a band, and one more document never moves it far.
    """
    fields = ["n_tokens", "chars_per_token", "byte_share", "entropy"]
    usable = measures.where(~base_failed(F.col("m")) & (F.col("m.n_tokens") > 0))
    usable = materialized(usable.select("language", F.struct(*[f"m.{f}" for f in fields]).alias("m")))
    length = F.log2("m.n_tokens")
    count = F.count(F.lit(1))
    slope = (count * F.covar_pop("m.entropy", length) + SLOPE_WEIGHT * PROSE["slope"]) / (count * F.var_pop(length) + SLOPE_WEIGHT)
    middle = {
        "chars": F.percentile_approx("m.chars_per_token", 0.5),
        "bytes": F.percentile_approx("m.byte_share", 0.5),
        "slope": slope,
        "base": F.avg("m.entropy") - slope * F.avg(length),
    }
    centre = _drawn_to_all(usable, middle, MIDDLE_WEIGHT)
    # quartiles of a normal distribution lie 1.349 standard deviations apart
    quartiles = {c: F.percentile_approx(f"{c}_off", [0.25, 0.5, 0.75]) for c in ("chars", "entropy")}
    spread = {f"{c}_spread": (F.get(q, F.lit(2)) - F.get(q, F.lit(0))) / 1.349 for c, q in quartiles.items()}
    spread["entropy_middle"] = F.get(quartiles["entropy"], F.lit(1))
    off = _with_bands(usable, centre).select("language", _chars_off().alias("chars_off"), _entropy_off().alias("entropy_off"))
    return materialized(centre.join(_drawn_to_all(off, spread, WIDTH_WEIGHT).drop("documents", "chars_margin"), "language"))


def _drawn_to_all(rows: DataFrame, figures: dict[str, Column], all_weight: int) -> DataFrame:
    """``figures`` of each language, drawn towards those of all rows, and these towards ``PROSE``."""
    count = F.count(F.lit(1)).alias("documents")
    named = [c.alias(name) for name, c in figures.items()]
    everything = rows.agg(count, *named).first()
    weight = everything["documents"] / (everything["documents"] + PROSE_WEIGHT)
    prior = {f: (1 - weight) * PROSE[f] + weight * (everything[f] or 0.0) for f in figures}
    own = F.col("documents") / (F.col("documents") + all_weight)
    margin = (1 - own) * LANGUAGE_MARGIN * prior.get("chars", 0.0)
    drawn = [(own * F.col(f) + (1 - own) * prior[f]).alias(f) for f in figures]
    return materialized(rows.groupBy("language").agg(count, *named).select("language", "documents", *drawn, margin.alias("chars_margin")))


def _with_bands(rows: DataFrame, bands: DataFrame) -> DataFrame:
    """Join bands by language; most rows may share one, so they are sent to the rows if they are few."""
    few = bands.count() <= BROADCAST_LANGUAGES
    return rows.join(F.broadcast(bands) if few else bands, "language", "left")


def _chars_off() -> Column:
    return (F.col("m.chars_per_token") - F.col("chars")) * F.sqrt("m.n_tokens")


def _entropy_off() -> Column:
    return F.col("m.entropy") - F.col("base") - F.col("slope") * F.log2("m.n_tokens")


def language_of(lang: Column) -> Column:
    """The key of a band; documents without a language share one."""
    return F.coalesce(lang.cast("string"), F.lit("und"))


def judged(rows: DataFrame, bands: DataFrame, width: float = BAND_WIDTH) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows with ``language`` and ``m``, given :func:`language_bands` of them."""
    inside = (
        (F.abs(_chars_off()) <= width * F.col("chars_spread") + F.col("chars_margin") * F.sqrt("m.n_tokens"))
        & (_entropy_off() - F.col("entropy_middle") >= -width * F.col("entropy_spread"))
        & (F.col("m.byte_share") <= F.col("bytes") + BYTE_MARGIN)
    )
    failed = base_failed(F.col("m"))
    return (
        _with_bands(rows, bands)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & F.coalesce(inside, F.lit(False)))
        .drop(*[c for c in bands.columns if c != "language"])
    )


def good_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns as they are.

    ``docs`` has ``text`` and ``lang``; null and empty texts are rejected as
    too short.  An empty table stays empty; repeated rows are judged alike.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    measured_docs = in_small_batches(docs).select(row, language_of(F.col("lang")).alias("language"), measured(F.col("text"), vocabulary).alias("m"))
    # texts are written once with their measures, as measuring costs far more than writing
    rows = materialized(measured_docs.where(~base_failed(F.col("m"))))
    return judged(rows, language_bands(rows)).where("kept").select("row.*")
