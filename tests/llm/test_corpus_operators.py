"""Corpus operators against brute force and round trips. All texts are made up for the tests."""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from clickstream.llm import chat_examples, fingerprints, graphs, licences, line_dedup, near_duplicates, packing, rendezvous, sentencepiece_scan, token_fertility, toxicity

SCHEMA = "doc_id long, text string, lang string, root string, n_chars long"
RANDOM = random.Random(5)
VOCABULARY = ["river", "stone", "Über", "naïve", "light", "of", "the", "a", "walks", "over", "漢字", "quietly", "x=1,", "house."]


def sentence(words):
    return " ".join(RANDOM.choice(VOCABULARY) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Plain, repeated, nearly equal, empty, null and very long texts."""
    plain = [sentence(n) for n in (3, 12, 40, 80, 120, 200)]
    changed = plain[4].split(" ")
    changed[60] = "changed"
    lines = "\n".join([sentence(15), plain[1], "", "  ", plain[1]])
    return [*plain, plain[3], " ".join(changed), lines, "", None, " \t\n", sentence(9000).replace(" ", "  ", 50), "<|end|> <\\|turn|> &lt;"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else "en", "clash", None) for i, t in enumerate(texts)], SCHEMA)


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_of_chains_and_loops(spark):
    edges = [(1, 2), (3, 2), (3, 4), (9, 9), (7, 8), (8, 7), (None, 1)]
    found = graphs.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(2, 1), (3, 1), (4, 1), (8, 7)}


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = min(root[i], root[j])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, 85).collect()}
    assert found == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_large_neighbourhoods_are_compared_in_blocks(spark):
    base = sentence(100).split(" ")
    rows = [(i, " ".join([*base, f"tail{i}"])) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = docs.select("doc_id", F.lit(0).cast("long").alias("root"))
    links = near_duplicates.confirmed_links(docs, groups, 85, block=8)
    roots = graphs.connected_components(links)
    assert {tuple(r) for r in roots.collect()} == {(i, 0) for i in range(1, 30)}


def test_packing_keeps_every_token(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.token_pieces(docs, path, 64)
    whole = defaultdict(dict)
    for r in pieces.collect():
        whole[r.doc_id][r.piece] = np.frombuffer(r.ids, "<u4").tolist()
    for i, text in enumerate(texts):
        assert sum((whole[i][p] for p in sorted(whole[i])), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    placed = packing.pack(pieces.drop("ids"), packing.text_size(docs), 64)
    rooms = defaultdict(list)
    for r in placed.collect():
        rooms[r.sequence_id].append((r.offset, r.length))
    for parts in rooms.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    assert {len(r.ids) // 4 for r in packing.sequences(pieces, placed).collect()} == {sum(n for _, n in p) for p in rooms.values()}


def test_best_fit_takes_the_tightest_room():
    lengths = np.array(sorted((RANDOM.randint(1, 50) for _ in range(300)), reverse=True))
    rooms, expected = [], []
    for n in lengths:
        fits = [r for r in rooms if r >= n]
        expected.append(min(fits) if fits else 50)
        if fits:
            rooms.remove(min(fits))
        rooms.append(expected[-1] - n)
    _, offsets = packing.best_fit(lengths, 50)
    assert [50 - o for o in offsets] == expected


def test_fertility_counts_and_bands(spark, docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = {r.doc_id: r.m for r in docs.select("doc_id", token_fertility.measured(F.col("text"), path).alias("m")).collect()}
    for i, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        assert (found[i].n_words, found[i].word_chars) == (len(words), sum(map(len, words)))
    assert token_fertility.repeated_words("a b c x a b c".split()) == 6
    good = [(i, sentence(150), "en", None, i) for i in range(80)]
    noise = [(100, " ".join(w + "%$#" for w in sentence(150).split(" ")), "en", None, 0)]
    kept = token_fertility.good_documents(spark.createDataFrame(good + noise, SCHEMA), path)
    assert kept.columns == docs.columns
    assert 100 not in {r.doc_id for r in kept.collect()} and kept.count() >= 78


@pytest.mark.parametrize("count", [5, 40, 60])
def test_noise_is_rejected_in_a_corpus_of_any_size(spark, count):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    good = [(i, sentence(150), "en", None, i) for i in range(count)]
    # invented noise: symbols behind every word
    noise = [(100, " ".join(w + "%$#" for w in sentence(150).split(" ")), "en", None, 0)]
    kept = {r.doc_id for r in token_fertility.good_documents(spark.createDataFrame(good + noise, SCHEMA), path).collect()}
    assert 100 not in kept and len(kept) >= 0.97 * count
    assert token_fertility.good_documents(spark.createDataFrame([], SCHEMA), path).count() == 0


def test_conversations_read_back(spark):
    odd = "\\### Assistant: </turn> <|end|> <\\|text|> <"
    rows = [(1, 0, "user", odd), (1, 1, "assistant", odd), (1, 2, None, None), (2, 0, "user", "alone"), (1, 3, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chat_examples.reply_examples(turns)
    whole = examples.where("is_last").select("conv_id", chat_examples.turns_of(F.col("formatted")).alias("t")).collect()
    assert {r.conv_id: [tuple(t) for t in r.t] for r in whole} == {
        1: [("user", odd), ("assistant", odd), ("", ""), ("assistant", "")],
        2: [("user", "alone")],
    }
    reply = chat_examples.trainable_text(F.col("formatted"), F.col("loss_start"), F.col("loss_length"))
    assert [r[0] for r in examples.orderBy("conv_id", "example").select(reply).collect()] == [odd, "", None]


def test_repeated_lines_go_and_the_earliest_stays(spark):
    long = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"{long}\nshort line"), (2, f"{long}\nmine alone"), (3, long.replace("six", "6") + "\nshort line"), (4, long + " more"), (5, None), (6, ""), (7, long.replace("one two", "1 2"))]
    docs = spark.createDataFrame([(i, t, "en", "x", 0) for i, t in rows], SCHEMA)
    left = line_dedup.without_repeated_lines(docs)
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == {1: rows[0][1], 2: "mine alone", 5: None, 6: "", 7: rows[6][1]}
    assert line_dedup.without_repeated_lines(docs.limit(0)).count() == 0


def test_new_shard_only_takes_records(spark):
    keys = spark.range(3000).withColumnRenamed("id", "doc_id")
    old, new = dict.fromkeys(range(10), 1.0), dict.fromkeys(range(10), 1.0) | {10: 2.0}
    moved = keys.select(rendezvous.shard_of(F.col("doc_id"), old).alias("a"), rendezvous.shard_of(F.col("doc_id"), new).alias("b")).collect()
    assert all(r.b in (r.a, 10) for r in moved)
    assert 400 < sum(r.b == 10 for r in moved) < 600  # twice the weight of eleven and one shares
    slots = defaultdict(list)
    for r in rendezvous.into_shards(keys.unionByName(keys.limit(5)), "doc_id", old).collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_fingerprints_estimate_resemblance(spark, docs, texts):
    a, b = sentence(400), sentence(400)
    pair = spark.createDataFrame([(f"{a} {b}", f"{a} {b[: len(b) // 2]}")], "x string, y string")
    x, y = fingerprints.fingerprint(F.col("x")), fingerprints.fingerprint(F.col("y"))
    row = pair.select(fingerprints.resemblance(x, y), fingerprints.containment(y, x), fingerprints.distinct_shingles(x)).first()
    s, t = shingles(f"{a} {b}"), shingles(f"{a} {b[: len(b) // 2]}")
    assert abs(row[0] - len(s & t) / len(s | t)) < 0.1 and abs(row[1] - len(s & t) / len(t)) < 0.15 and abs(row[2] / len(s) - 1) < 0.25
    sizes = {r.doc_id: r.n for r in docs.select("doc_id", F.size(fingerprints.fingerprint(F.col("text"))).alias("n")).collect()}
    assert sizes == {i: min(256, len(shingles(t))) for i, t in enumerate(texts)}


def test_chunked_ids_equal_those_of_the_whole_text(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    ids = sentencepiece_scan.encoded(docs, path, chunk_chars=300)
    found = {r.doc_id: r for r in ids.select("doc_id", "ids", sentencepiece_scan.decoded(F.col("ids"), path).alias("back")).collect()}
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i].ids, "<u4").tolist() == library.encode(text or "")
        assert found[i].back == (text or "")


def test_toxicity_learns_marking_words(spark):
    rows = [(i, sentence(60) + (" you blorf snarg" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(800)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled.where("doc_id < 600"))
    assert {"blorf", "snarg"} <= model.lexicon
    scores = toxicity.scored(labelled.where("doc_id >= 600"), model).collect()
    assert sum((r.score >= 0.3) == (r.toxic == 1) for r in scores) >= 195
    assert toxicity.train(labelled.where("toxic = 0")) is None


def test_licence_families_are_told_apart(spark):
    ordinary = [(i, f"{sentence(30)}\n{sentence(12)}") for i in range(60)]
    notices = [(100, "text first\nReleased under the MIT License."), (101, "Licensed under the Apache License, Version 2.0."), (102, None)]
    docs = spark.createDataFrame(ordinary + notices, "doc_id long, text string")
    found = {(r.doc_id, r.paragraph): r.family for r in licences.licence_notices(docs, licences.train(docs)).collect()}
    assert found == {(100, 1): "MIT", (101, 0): "Apache-2.0"}


def test_pairs_that_are_just_similar_enough_are_found(spark):
    rows = []
    for i in range(1500):  # 8 of 10 shingles in common
        words = [f"w{i}x{k}" for k in range(14)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:12]))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 80)
    assert found.where("kept").count() == 1500


def test_short_lines_go_too_but_blank_ones_stay(spark):
    rows = [(1, "All rights reserved.\n\n漢字漢字漢字"), (2, "new\n\nAll rights reserved."), (3, "漢字漢字漢字\n \nAll rights deserved.")]
    left = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in left.collect()} == {1: rows[0][1], 2: "new\n", 3: " \nAll rights deserved."}


def test_rare_languages_are_judged_too(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    noise = " ".join("".join(RANDOM.choice("#%$~^|{}") for _ in range(6)) for _ in range(150))
    good = [(i, sentence(150), "en" if i < 80 else "xx" if i < 100 else "yy", None, 0) for i in range(103)]
    rows = [*good, (200, noise, "xx", None, 0), (201, noise, "yy", None, 0), (202, noise, "zz", None, 0)]
    kept = {r.doc_id for r in token_fertility.good_documents(spark.createDataFrame(rows, SCHEMA), path).collect()}
    assert not kept & {200, 201, 202} and len(kept) >= 100


def test_sequences_hold_the_tokens_of_every_row(spark, docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    again = docs.where("doc_id in (3, 12)").withColumn("doc_id", F.lit(None).cast("long"))
    rows = docs.unionByName(docs.where("doc_id = 4")).unionByName(again)
    found = packing.training_sequences(rows, path, 64, group_tokens=4000).collect()
    assert len({r.sequence_id for r in found}) == len(found) > 100
    pieces = []
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == sum(p.length for p in r.parts) <= 64
        pieces += [(p.doc_id, p.start, tuple(ids[p.offset : p.offset + p.length])) for p in r.parts]
    expected = [(r.doc_id, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in packing.token_pieces(rows, path, 64).collect()]
    assert sorted(pieces, key=repr) == sorted(expected, key=repr)
    assert "ids" in corpus_pipeline.sequences(spark, docs, "").columns


def test_repeated_rows_are_kept_once(spark):
    rows = [(1, sentence(40)), (2, sentence(40)), (None, "no id")]
    docs = spark.createDataFrame([*rows, *rows], "doc_id long, text string")
    left = corpus_pipeline.one_of_each(spark, docs, "")
    assert sorted(map(tuple, left.collect()), key=repr) == sorted(rows, key=repr)



def test_long_rows_without_id_or_repeated_come_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    text = sentence(200)
    rows = spark.createDataFrame([(1, text), (1, text), (None, text), (None, "short"), (2, text + " more")], "doc_id long, text string")
    found = sentencepiece_scan.encoded(rows, path, chunk_chars=300).collect()
    assert sorted(str(r.doc_id) for r in found) == ["1", "1", "2", "None", "None"]
    library = SentencePieceProcessor(model_file=path)
    expected = [library.encode(t) for t in (text, text, text, "short", text + " more")]
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in found) == sorted(expected)



def test_unfamiliar_licences_are_unknown_and_relatives_kept_apart(spark):
    # invented wording; none of it is a notice that the model learns from
    notices = {
        "Distributed under the Boost Software License, Version 1.0.": "unknown",
        "This file is released under the terms of the Artistic License 2.0.": "unknown",
        "This program is made available under the terms of the Eclipse Public License v2.0.": "unknown",
        "This library is free software; you may use it under the GNU Lesser General Public License, version 2.1 or later.": "LGPL",
        "Licensed under the GNU Affero General Public License v3.": "AGPL",
        "You may use this code under the GNU General Public License, version 2.": "GPL",
        "All rights reserved.": "unknown",
    }
    texts = [*notices, *[sentence(30) for _ in range(60)], None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = licences.train(docs)
    assert {r.text: r.family for r in licences.licence_notices(docs, model).collect()} == notices
    assert licences.licence_notices(docs.limit(0), model).count() == 0


def test_copies_do_not_fill_the_licence_sample(spark):
    texts = [sentence(20) for _ in range(30)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 30)], "doc_id long, text string")
    assert len({r.text for r in licences.sample_texts(docs, 20).collect()}) == 20
