"""Licence notices: which paragraphs of a corpus name a licence, and which one.

A multinomial logistic regression over hashed word pairs tells the families
apart.  It learns from the public notices below, from pieces of them, and from
ordinary paragraphs of the corpus itself.  A paragraph that reads like a
notice but fits no family well enough is *unknown*.  How much like a notice it
must read is calibrated on all paragraphs of the corpus that share little with
any notice.  The unknown class is learned from the wording that families have
in common, so it also takes in licences that are not listed here.  A prediction
is confirmed if no other family's notices are closer to the paragraph.

Everything here is a DataFrame operation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream.llm.expressions import given, words
from clickstream.llm.graphs import materialized

# Customary notices of each family. "unknown" holds wording that many licences share.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT license. See the LICENSE file for details.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "SPDX-License-Identifier: MIT",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "Licensed under the GNU General Public License, version 2.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License.",
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Distributed under the BSD 3-Clause License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "unknown": (
        "All rights reserved.",
        "This work has been released into the public domain.",
        "This program and the accompanying materials are made available under the terms of the license.",
        "All rights reserved. Use is subject to the terms of the license agreement.",
        "This work is licensed under the terms of the following license.",
        "Distributed under a proprietary license. Copyright of the authors.",
    ),
}
ORDINARY = "none"
FEATURES = 1 << 13
# Different texts whose paragraphs stand for ordinary text in training.
ORDINARY_DOCUMENTS = 400
# Of ordinary paragraphs, at most this share may be taken for a notice, and none that is less likely one than not.
FALSE_ALARMS, NOTICE_PROBABILITY = 0.001, 0.5
# A family must be this likely, and share this much of a notice's word pairs with the paragraph.
FAMILY_PROBABILITY, CONFIRMING_SHARE = 0.5, 0.5
# With less than this in common, a paragraph is no notice at all.
LEAST_SHARE = 0.25


def word_pairs(text: Column) -> Column:
    """Distinct neighbouring words in lower case, with a mark at either end."""
    bare = F.transform(words(F.lower(text)), lambda w: F.btrim(w, F.lit(".,;:()\"'")))

    def pairs(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(w) - 1), lambda i: F.concat_ws(" ", F.get(w, i - 1), F.get(w, i)))

    return F.array_distinct(given(F.concat(F.array(F.lit("^")), bare, F.array(F.lit("$"))), pairs))


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id, paragraph, text`` for every line that holds anything, counted from 0."""
    rows = docs.select("doc_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("paragraph", "text"))
    return rows.where(F.trim("text") != "")


@dataclass(frozen=True)
class LicenceModel:
    families: list[str]
    regression: LogisticRegressionModel


def _vectors(rows: DataFrame) -> DataFrame:
    return HashingTF(inputCol="pairs", outputCol="features", numFeatures=FEATURES, binary=True).transform(rows)


def _notice_pairs(spark: SparkSession) -> dict[str, list[list[str]]]:
    """The word pairs of every notice, worked out once instead of for each row."""
    pairs = [F.array(*[word_pairs(F.lit(t)) for t in texts]).alias(family) for family, texts in NOTICES.items()]
    return spark.range(1).select(*pairs).first().asDict()


def _is_ordinary(pairs: Column, notices: dict[str, list[list[str]]]) -> Column:
    """Whether less than a third of ``pairs`` occur in notices."""
    known = sorted({pair for family in notices.values() for notice in family for pair in notice})
    return 3 * F.size(F.array_intersect(pairs, F.lit(known))) < F.size(pairs)


def _common_wording(notices: dict[str, list[list[str]]]) -> list[list[str]]:
    """What is left of each notice without the word pairs that only its family uses."""
    found = []
    for family, texts in notices.items():
        others = {pair for other, theirs in notices.items() if other != family for notice in theirs for pair in notice}
        found += [shared for notice in texts if len(shared := [pair for pair in notice if pair in others]) > 1]
    return found


def sample_texts(docs: DataFrame, count: int) -> DataFrame:
    """``doc_id, text``: the ``count`` different texts with the smallest hashes, which stand in for ids."""
    hashed = docs.where(F.length("text") > 0).select(F.xxhash64("text").alias("doc_id"), "text")
    least = hashed.select("doc_id").distinct().orderBy("doc_id").limit(count)
    return hashed.join(F.broadcast(least), "doc_id").dropDuplicates(["doc_id"])


def train(docs: DataFrame, ordinary_documents: int = ORDINARY_DOCUMENTS) -> LicenceModel:
    """Learn the families from ``NOTICES`` and ordinary text from a few documents of ``docs``.

    ``ordinary_documents`` different texts are read.  Paragraphs that have a
    third of their word pairs from notices are left out.
    """
    spark = docs.sparkSession
    families = [ORDINARY, *NOTICES]
    notices = spark.createDataFrame([(families.index(f), t) for f, texts in NOTICES.items() for t in texts], "label int, text string")
    # whole notices and every stretch of eight words
    w = words(F.col("text"))
    stretches = F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - 7, F.lit(1)), F.lit(2)), lambda i: F.array_join(F.slice(w, i, F.lit(8)), " "))
    positive = notices.select("label", F.explode(F.array_distinct(F.concat(F.array("text"), stretches))).alias("text"))
    positive = positive.select("label", word_pairs(F.col("text")).alias("pairs"))
    known = _notice_pairs(spark)
    common = spark.createDataFrame([(families.index("unknown"), pairs) for pairs in _common_wording(known)], "label int, pairs array<string>")

    ordinary = paragraphs(sample_texts(docs, ordinary_documents)).select(F.lit(0).alias("label"), word_pairs(F.col("text")).alias("pairs"))
    ordinary = _vectors(ordinary.where(_is_ordinary(F.col("pairs"), known)).distinct())
    training = _vectors(positive.unionByName(common)).select("label", "features", F.lit(1.0).alias("weight"))
    training = materialized(training.unionByName(ordinary.select("label", "features", F.lit(0.1).alias("weight"))))
    regression = LogisticRegression(family="multinomial", weightCol="weight", regParam=0.002, elasticNetParam=0.5, maxIter=30).fit(training)
    return LicenceModel(families, regression)


def licence_notices(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """``doc_id, paragraph, family, probability, notice_share, text`` for each paragraph that reads like a notice.

    ``family`` is *unknown* if no family is likely enough or another one's
    notices are closer; ``notice_share`` is the largest share of a notice's
    word pairs, or of the paragraph's if it is the shorter one, that both
    have.  Null and empty texts have no paragraphs, an empty table no notices;
    long texts are read whole.  Repeated rows are
    reported each time.  Other columns are ignored.
    """
    notices = _notice_pairs(docs.sparkSession)
    rows = paragraphs(docs).withColumn("pairs", word_pairs(F.col("text")))
    scores = model.regression.transform(_vectors(rows)).select("doc_id", "paragraph", "text", "pairs", vector_to_array("probability").alias("p"))
    scores = scores.withColumn("notice", 1 - F.get("p", F.lit(0)))
    # one pass over all paragraphs: a number for each, and the few that may be notices in full
    likely = F.when(F.col("notice") >= NOTICE_PROBABILITY, F.struct(*scores.columns))
    scores = materialized(scores.select(F.when(_is_ordinary(F.col("pairs"), notices), F.col("notice")).alias("ordinary"), likely.alias("likely")))
    limit = scores.agg(F.percentile_approx("ordinary", 1 - FALSE_ALARMS, round(100 / FALSE_ALARMS))).first()[0]
    found = scores.select("likely.*").where(F.col("notice") >= max(NOTICE_PROBABILITY, limit or 0.0))
    best = F.array_max(F.transform(F.slice("p", 2, len(model.families)), lambda p, i: F.struct(p.alias("p"), i.alias("i"))))
    named = found.withColumn("best", best).select(
        "doc_id",
        "paragraph",
        "text",
        "pairs",
        F.col("best.p").alias("probability"),
        F.get(F.lit(model.families[1:]), F.col("best.i")).alias("likely"),
        F.col("best.i").alias("i"),
    )

    def share(notice: Column) -> Column:
        return F.size(F.array_intersect(notice, F.col("pairs"))) / F.least(F.size(notice), F.size("pairs"))

    shares = F.array(*[F.array_max(F.transform(F.lit(notices[f]), share)) for f in model.families[1:]])
    named = named.withColumn("shares", shares).withColumn("notice_share", F.array_max("shares"))
    confirmed = (F.get("shares", F.col("i")) >= CONFIRMING_SHARE) & (F.get("shares", F.col("i")) == F.col("notice_share"))
    sure = (F.col("probability") >= FAMILY_PROBABILITY) & confirmed
    return named.where(F.col("notice_share") >= LEAST_SHARE).select(
        "doc_id", "paragraph", F.when(sure, F.col("likely")).otherwise("unknown").alias("family"), "probability", "notice_share", "text"
    )
