"""Properties checked on random inputs against brute-force Python."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickstream.operators import sequences, visitors
from clickstream.operators.windows import sliding_window_counts

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

events = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 200_000)), min_size=0, max_size=40)


@SETTINGS
@given(events, st.sampled_from([(60_000, 10_000), (50_000, 20_000), (30_000, 30_000)]), st.sampled_from([1, 3, 64]))
def test_sliding_counts_equal_brute_force(spark, rows, window, chunk):
    size, slide = window
    df = spark.createDataFrame(rows, "k bigint, ms bigint")
    got = Counter({(r.window_end, r.k): r.cnt for r in sliding_window_counts(df, ["k"], "ms", size, slide, chunk=chunk).collect()})
    want = Counter()
    for k, ms in rows:
        b = ms // slide + 1
        while b * slide - size <= ms:
            want[(b * slide, k)] += 1
            b += 1
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2_000_000), st.integers(0, 7200)), min_size=1, max_size=40))
def test_bloom_never_exceeds_exact(spark, rows):
    df = spark.createDataFrame([(i, u, s) for i, (u, s) in enumerate(rows)], "seq bigint, user_id bigint, secs bigint")
    views = df.withColumn("ts", F.timestamp_seconds("secs"))
    exact = {r.window_end: r.uv for r in visitors.exact_distinct_count(views).collect()}
    bloom = {r.window_end: r.uv for r in visitors.bloom_distinct_count(views).collect()}
    assert exact.keys() == bloom.keys()
    assert all(bloom[w] <= exact[w] for w in exact)


def _brute_pairs(types):
    return sum(1 for a, b in zip(types, types[1:]) if a == b == "fail")


def _brute_pattern(types):
    out = []
    for i in range(len(types) - 1):
        if types[i] == types[i + 1] == "fail":
            b = i + 1
            anchors = [(0, b)]
            succ = [j for j in range(b + 1, len(types)) if types[j] == "success"]
            if len(succ) >= 3:
                anchors.append((3, succ[2]))
            for branch, q in anchors:
                if q + 1 < len(types) and types[q + 1] != "fail" and "fail" in types[q + 2:]:
                    out.append((i + 1, branch))
    return sorted(out)


@SETTINGS
@given(st.lists(st.sampled_from(["fail", "success", "logout"]), min_size=0, max_size=25))
def test_patterns_equal_brute_force(spark, types):
    rows = [(i + 1, 7, "ip", t, i // 3) for i, t in enumerate(types)]
    df = spark.createDataFrame(rows, "seq bigint, user_id bigint, ip string, event_type string, secs bigint")
    ev = sequences.sequence_positions(df.withColumn("ts", F.timestamp_seconds("secs")), block_seconds=2, persist=False)
    assert sequences.fail_pair_warnings(ev).count() == _brute_pairs(types)
    got = sorted((r.first_seq, r.branch) for r in sequences.full_login_pattern(ev).collect())
    assert got == _brute_pattern(types)
