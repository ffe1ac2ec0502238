"""Visits, attributed purchases and takeover alerts against brute force. All events are made up for the tests."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clickstream.operators import sequences, visits

BEHAVIOR = "seq long, user_id long, item_id long, behavior string, ts timestamp"


def events(spark, rows):
    """``rows``: user, item, behaviour and second of each event."""
    numbered = [(i, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(numbered, "seq long, user_id long, item_id long, behavior string, s long").select(
        "seq", "user_id", "item_id", "behavior", F.timestamp_seconds("s").alias("ts")
    )


def seconds(ts):
    return int(ts.timestamp())


@pytest.fixture(scope="module")
def week():
    """One user active all week without a long break, others now and then; in no order."""
    chance = random.Random(11)
    rows = [(1, chance.randrange(5), "pv", t) for t in range(0, 604_800, 1700)]
    for _ in range(600):
        rows.append((chance.randrange(2, 6), chance.randrange(4), chance.choice(["pv", "buy", "Buy", "cart"]), 600 * chance.randrange(1000)))
    chance.shuffle(rows)
    return rows


def test_visits_equal_brute_force(spark, week):
    by_user = defaultdict(list)
    for user, item, behavior, second in week:
        by_user[user].append((second, item, behavior))
    expected = []
    for user, found in by_user.items():
        visit = []
        for event in [*sorted(found), (10**9, 0, "")]:
            if visit and event[0] - visit[-1][0] > 1800:
                items, buys = {v[1] for v in visit}, sum(v[2] == "buy" for v in visit)
                expected.append((user, visit[0][0], visit[-1][0], len(visit), len(items), buys))
                visit = []
            visit.append(event)
    found = [(r[0], seconds(r[1]), seconds(r[2]), *r[3:]) for r in visits.user_sessions(events(spark, week)).collect()]
    assert sorted(found) == sorted(expected)
    assert (1, 0, 604_800 - 604_800 % 1700, 356, 5, 0) in found


def test_thirty_idle_minutes_continue_a_visit(spark):
    rows = [(1, 1, "pv", 0), (1, 1, "pv", 1800), (1, 1, "buy", 3601)]
    assert visits.user_sessions(events(spark, rows)).count() == 2
    assert visits.user_sessions(events(spark, rows), idle_seconds=1801).count() == 1
    assert visits.user_sessions(events(spark, rows).limit(0)).count() == 0


def test_attributed_purchases_equal_brute_force(spark, week):
    expected = []
    for seq, (user, item, behavior, second) in enumerate(week):
        if behavior == "buy":
            views = [(s, i) for i, (u, x, b, s) in enumerate(week) if (u, x, b) == (user, item, "pv") and (s, i) < (second, seq)]
            expected.append((seq, user, item, max(views)[1] if views else None, second - max(views)[0] if views else None))
    assert sorted(map(tuple, visits.attributed_purchases(events(spark, week)).collect())) == sorted(expected)


def logins(spark, text, user=1):
    kinds = {"F": "fail", "S": "success", "X": "logout"}
    rows = [(i, user, "10.0.0.1", kinds[c], i) for i, c in enumerate(text)]
    return spark.createDataFrame(rows, "seq long, user_id long, ip string, event_type string, s long").withColumn("ts", F.timestamp_seconds("s")).drop("s")


@pytest.mark.parametrize(
    "text, expected",
    [("FFFS", [(3, 3, 0)]), ("FFSS", [(2, 2, 0)]), ("FS", []), ("FSFS", []), ("FFXS", []), ("SFFXFFFFS", [(8, 4, 4)]), ("FF", []), ("", [])],
)
def test_takeover_needs_unbroken_fails(spark, text, expected):
    found = sequences.success_after_fails(sequences.sequence_positions(logins(spark, text), persist=False))
    assert [(r.seq, r.fails, r.first_fail_time) for r in found.collect()] == expected


def test_a_run_of_fails_may_span_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(sequences, "RUN_BLOCK", 8)
    text = "S" + "F" * 100 + "S" + "F" * 3 + "S"
    found = sequences.success_after_fails(sequences.sequence_positions(logins(spark, text), persist=False))
    assert sorted((r.seq, r.fails, r.first_fail_time) for r in found.collect()) == [(101, 100, 1), (105, 3, 102)]
