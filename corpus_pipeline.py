"""From raw documents to training sequences: the stages in order, each on what the one before kept."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream.llm import line_dedup, near_duplicates, packing, queries, token_fertility, toxicity
from clickstream.sources.tables import read_table
from clickstream.streaming.replay import checkpoint_root

# Documents that share this many of 100 shingles are copies of each other.
COPY_PERCENT = 80


def good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the token fertility rules reject."""
    return token_fertility.good_documents(docs, queries.tokenizer_file("piece_bpe_32k.model"))


def harmless(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are likely to be toxic."""
    model = queries.toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return toxicity.scored(docs, model).where(F.col("score") < queries.TOXIC_SCORE).select(*[f"`{c}`" for c in docs.columns])


def new_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier one."""
    return line_dedup.without_repeated_lines(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, once if its row is repeated."""
    copies = near_duplicates.near_duplicates(docs, COPY_PERCENT).where(~F.col("kept")).select("doc_id").distinct()
    first = docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return first.select(*[f"`{c}`" for c in docs.columns])


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all tokens in training sequences."""
    return packing.training_sequences(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_text),
    ("toxicity", harmless),
    ("line dedup", new_lines),
    ("near duplicates", one_of_each),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written to the shared folder and read again."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
