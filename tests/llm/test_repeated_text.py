"""Suffix arrays and repeated passages against brute force. All texts are made up for the tests."""

import random
import time
from collections import Counter

import pytest
from clickstream.llm import repeated_text
from clickstream.llm.repeated_text import without_repeats
from clickstream.llm.suffix_array import common_prefixes, suffix_array
from hypothesis import given, settings
from hypothesis import strategies as st


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=40))
def test_suffix_array_equals_sorting(text):
    found = suffix_array(text)
    assert found == sorted(range(len(text)), key=lambda i: text[i:])
    shared = common_prefixes(text, found)
    for rank in range(1, len(text)):
        a, b = text[found[rank - 1] :], text[found[rank] :]
        assert shared[rank] == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


@pytest.mark.parametrize("text", [[1] * 200_000, [1, 2] * 100_000, list(range(200_000)), list(range(200_000, 0, -1)), ([1] * 99 + [2]) * 2000])
def test_regular_sequences_take_linear_time(text):
    began = time.process_time()
    assert sorted(suffix_array(text)) == list(range(len(text)))
    assert time.process_time() - began < 20


def expected(texts, span):
    texts = [(t or "").encode() for t in texts]
    windows = Counter(t[i : i + span] for t in texts for i in range(len(t) - span + 1))
    for text in texts:
        covered = bytearray(len(text))
        for i in range(len(text) - span + 1):
            if windows[text[i : i + span]] > 1:
                covered[i : i + span] = b"\1" * span
        kept = bytes(c for c, gone in zip(text, covered) if not gone)
        spans = sum(1 for i, gone in enumerate(covered) if gone and not (i and covered[i - 1]))
        yield len(text), sum(covered), spans, kept


def similar_texts(count, words=("ab", "a", "bca", "cab ", "\n", "xyz", "é")):
    chance = random.Random(3)
    sentence = lambda most: "".join(chance.choice(words) for _ in range(chance.randint(0, most)))
    known = [sentence(120) for _ in range(12)]
    for i in range(count):
        text = sentence(90) if i % 3 == 0 else chance.choice(known)
        cut = chance.randint(0, len(text))
        yield chance.choice(known)[:40] * (i % 7 == 0) + text[:cut] + chance.choice(["", "q", "zz"]) + text[cut + chance.randint(0, 1) :]


@pytest.mark.parametrize("span, bucket_pieces", [(12, 1000), (31, 1000), (20, 2)])
def test_repeated_passages_equal_brute_force(spark, span, bucket_pieces):
    """Also with a bucket so small that most pieces are compared by their windows' hashes."""
    texts = [*similar_texts(100), None, "", "short", "a" * 300, "ab" * 200]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    found = {r.doc_id: tuple(r)[1:] for r in without_repeats(docs, span, bucket_pieces).collect()}
    assert found == dict(enumerate(expected(texts, span)))


def test_rows_delivered_twice_or_without_an_id(spark):
    text = " ".join(f"word{i}" for i in range(100))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text[:150]), (None, text)], "doc_id long, text string")
    found = sorted(((r.doc_id, r.n_bytes, r.n_removed) for r in without_repeats(docs).collect()), key=str)
    assert found == [(1, len(text), len(text)), (1, len(text), len(text)), (2, 150, 0), (None, len(text), 0)]
    assert without_repeats(docs.limit(0)).collect() == []


def test_long_texts_are_cut_in_parts(spark, monkeypatch):
    from clickstream.llm import repeated_text

    monkeypatch.setattr(repeated_text, "_WINDOWS", 64)
    texts = list(similar_texts(40))
    whole = {}
    for text in texts:
        rows = [c for part in repeated_text._pieces(text.encode(), 12) if len(part) == 6 for c in zip(*(x.tolist() for x in part))] if len(text) >= 12 else []
        for start, length, lead, *_ in rows:
            whole.setdefault(text, set()).update(range(start, start + length))
            assert 0 <= lead <= length - repeated_text.anchor_bytes(12)
    assert len(whole) > 20


def test_large_groups_are_divided_until_they_are_small(spark, monkeypatch):
    """Many texts with one phrase in common and other letters around it; no window is left to be counted by its hash."""
    left = []
    by_hash = repeated_text._shared_windows
    monkeypatch.setattr(repeated_text, "_shared_windows", lambda pieces, span: left.append(pieces.count()) or by_hash(pieces, span))
    draw = random.Random(3)
    around = lambda: "".join(draw.choices("abc", k=30))
    docs = spark.createDataFrame([(i, around() + "the phrase that all share" + around()) for i in range(300)], "doc_id long, text string")
    without_repeats(docs, 40, 20).collect()
    assert left == [0]
