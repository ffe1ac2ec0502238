"""Toxic documents: boosted trees over a few dense features, with calibrated scores.

Labelled documents are split in three by a hash of their text, so copies stay
together.  The first part gives the lexicon, the words that toxic documents
have and others lack.  The second trains the trees on densities of lexicon
words, how close they stand to the second person, capitals, punctuation and
disguised spellings.  The third turns the trees' output into a probability
by isotonic regression.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import regex
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstream.llm.expressions import words
from clickstream.llm.graphs import in_small_batches, materialized

# At most so many labelled documents are used, those with the smallest text hashes.
TRAINING_DOCUMENTS = 20_000
# At most so many words make up the lexicon.
LEXICON_WORDS = 4096
# A word's toxic share, after adding so many harmless documents, must reach a half.
HARMLESS_PRIOR = 4
# A lexicon word this close to a word of the second person is aimed at the reader.
REACH = 4

SECOND_PERSON = frozenset(
    "you your yours yourself u ur tu te toi ton ta tes vous votre vos ti tus usted ustedes vosotros os du dich dir dein deine ihr euch euer sie ihnen".split()
)
# Digits and signs that stand for letters in disguised words.
_PLAIN = str.maketrans("013457@$!", "oieastasi")
_DISGUISED = re.compile(r"[^\W\d_][013457@$!*]+[^\W\d_]")
_CAPITALS = regex.compile(r"\p{Lu}+")
_EDGES = ".,;:!?\"'()[]{}*#%&$|<>-"

FEATURES = ("length", "hits", "density", "kinds", "aimed", "capitals", "exclamations", "punctuation", "disguised")


def features(text: Column, lexicon: frozenset[str]) -> Column:
    """An array with the numbers named in ``FEATURES``; null counts as empty."""

    @F.pandas_udf("array<double>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([text_features(text or "", lexicon) for text in batch], dtype=object)

    return measure.asNondeterministic()(text)  # else the optimizer may repeat it for each use


def text_features(text: str, lexicon: frozenset[str]) -> list[float]:
    disguised = set(_DISGUISED.findall(text))
    plain = [w.strip(_EDGES) for w in text.lower().split()]
    if disguised:
        plain = [w if w.isalpha() or w in lexicon else w.translate(_PLAIN) for w in plain]
    count = len(plain)
    if not count:
        return [0.0] * len(FEATURES)
    at = [i for i, w in enumerate(plain) if w in lexicon]
    aimed = sum(not SECOND_PERSON.isdisjoint(plain[max(0, i - REACH) : i + REACH + 1]) for i in at)
    letters = max(1, len(text))
    return [
        math.log1p(count),
        float(len(at)),
        len(at) / count,
        float(len({plain[i] for i in at})),
        aimed / count,
        sum(map(len, _CAPITALS.findall(text))) / letters,
        text.count("!") / letters,
        sum(map(text.count, ".,;:?")) / letters,
        len(disguised) / count,
    ]


def toxic_lexicon(labelled: DataFrame, size: int = LEXICON_WORDS) -> frozenset[str]:
    """The ``size`` most frequent words that mark toxic documents, from ``text, toxic``."""
    bare = F.transform(words(F.lower("text")), lambda w: F.btrim(w, F.lit(_EDGES)))
    found = labelled.select(F.explode(F.array_distinct(bare)).alias("word"), "toxic").groupBy("word")
    counts = found.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("documents"))
    marking = counts.where((F.length("word") > 1) & (2 * F.col("toxic") >= F.col("documents") + HARMLESS_PRIOR))
    return frozenset(row.word for row in marking.orderBy(F.desc("toxic"), "word").limit(size).collect())


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: frozenset[str]
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel


def training_texts(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``text, toxic`` of at most ``documents`` different labelled texts, those with the smallest hashes.

    Only hashes are joined and sorted; the few chosen ids then pick their texts.
    """
    text = F.coalesce("text", F.lit(""))
    hashes = docs.select("doc_id", F.xxhash64(text).alias("_order"))
    known = hashes.join(labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic"), "doc_id")
    chosen = materialized(known.dropDuplicates(["_order"]).orderBy("_order").limit(documents))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.xxhash64(text) == F.col("_order")).select("text", "toxic")


def train(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> ToxicityModel | None:
    """Learn from rows with ``text`` and ``toxic``, 0 or 1; others are left out.

    Returns None if one of the three parts lacks toxic or harmless documents.
    """
    text = F.coalesce("text", F.lit(""))
    known = labelled.where(F.col("toxic").isin(0, 1)).select(text.alias("text"), F.col("toxic").cast("int"), F.xxhash64(text).alias("_order"))
    known = materialized(known.dropDuplicates(["_order"]).orderBy("_order").limit(documents).withColumn("part", F.pmod("_order", F.lit(20))))
    parts = known.groupBy(F.col("part") < 9, F.col("part") < 16).agg(F.min("toxic").alias("low"), F.max("toxic").alias("high")).collect()
    if len(parts) < 3 or any(p.low == p.high for p in parts):
        return None
    lexicon = toxic_lexicon(known.where("part < 9"))
    rest = materialized(
        known.where("part >= 9").select("part", F.col("toxic").cast("double").alias("label"), array_to_vector(features(F.col("text"), lexicon)).alias("features"))
    )
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, minInstancesPerNode=5, seed=1).fit(rest.where("part < 16"))
    raw = trees.transform(rest.where("part >= 16")).select("label", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(raw)
    return ToxicityModel(lexicon, trees, calibration)


def scored(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that ``text`` is toxic.

    Null and empty texts get the score of a text without any sign of
    toxicity.  Without a model every score is 0.  An empty table stays empty;
    a column named ``score`` is replaced, all others stay.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.0))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "score"]).alias("row")
    measured = in_small_batches(docs).select(row, array_to_vector(features(F.col("text"), model.lexicon)).alias("features"))
    raw = model.trees.transform(measured).select("row", vector_to_array("probability")[1].alias("raw"))
    return model.calibration.transform(raw).select("row.*", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))
