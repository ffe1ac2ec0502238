"""The corpus operators applied to whole tables: one function per job.

Each takes the session and a folder of Parquet tables and returns one row per
document or piece, with numbers and check sums in place of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream.llm import (
    fill_in_middle,
    licences,
    line_dedup,
    near_duplicates,
    packing,
    rendezvous,
    repeated_text,
    sentencepiece_scan,
    token_fertility,
    toxicity,
)
from clickstream.llm.graphs import materialized
from clickstream.sources.tables import read_table

SHARDS = 40
TOXIC_SCORE = 0.3


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share at least 85 of 100 shingles, grouped; one of each group is kept."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), percent=85)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into as few sequences of 4,096 tokens as possible."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard of 40, its place there, and its shard if there were 41."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous.shard_of(F.col("doc_id"), dict.fromkeys(range(SHARDS + 1), 1.0)).alias("grown_shard"),
    )
    sharded = rendezvous.into_shards(docs, "doc_id", dict.fromkeys(range(SHARDS), 1.0))
    return sharded.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each document and whether the token fertility rules keep it."""
    docs = read_table(spark, data_dir, "documents")
    measures = materialized(
        docs.select(
            F.col("doc_id").cast("long"),
            token_fertility.language_of(F.col("lang")).alias("language"),
            token_fertility.measured(F.col("text"), tokenizer_file("piece_bpe_32k.model")).alias("m"),
        )
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = token_fertility.judged(measures, token_fertility.language_bands(measures))
    return judged.select("doc_id", *[f"m.{c}" for c in counts], "base_failed", "kept", "m.chars_per_token", "m.byte_share", "m.entropy")


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel | None:
    """Learn from labels that are not held out; None if there are too few."""
    return toxicity.train(toxicity.training_texts(docs, labels.where(~held_out(F.col("doc_id")))))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being toxic, and whether it reaches 0.3."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    model = toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return toxicity.scored(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once lines that repeat an earlier line are gone."""
    left = line_dedup.without_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    return left.select(
        "doc_id",
        F.length(text).cast("long").alias("n_chars"),
        F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paragraph that reads like a licence notice, with its licence family."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return licences.licence_notices(docs, licences.train(docs)).drop("text")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's tokens, and whether they read back as its text."""
    model = tokenizer_file("piece_bpe_32k.model")
    ids = sentencepiece_scan.encoded(read_table(spark, data_dir, "documents"), model)
    back = sentencepiece_scan.decoded(F.col("ids"), model)
    return ids.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
        (F.crc32(back.cast("binary")) == F.col("text_crc32")).alias("reads_back"),
    )


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its middle lines moved to the end, and the text read back from that."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", fill_in_middle.rearranged(F.col("text"), F.col("doc_id")).alias("moved"))
    back = fill_in_middle.restored(F.col("moved.text"), F.col("moved.form"))
    return docs.select(
        "doc_id",
        F.col("moved.lines").alias("n"),
        "moved.form",
        "moved.prefix_chars",
        "moved.middle_chars",
        F.sha2(F.col("moved.text").cast("binary"), 256).alias("output_sha256"),
        F.sha2(back.cast("binary"), 256).alias("restored_sha256"),
    )


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands elsewhere too in strings of 200 bytes, and what is left without it."""
    left = repeated_text.without_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
