"""Ranking sliding windows without expanding keys that can't be ranked."""

import random
from collections import Counter
from clickstream.plans import jobs

SIZE, SLIDE = 600, 50


def brute_force(rows, n):
    counts = Counter()
    for key, ms in rows:
        first = (ms // SLIDE + 1) * SLIDE
        for end in range(first, ms + SIZE + 1, SLIDE):
            counts[end, key] += 1
    ranked = set()
    for window in {end for end, _ in counts}:
        keys = sorted((-c, key) for (end, key), c in counts.items() if end == window)
        ranked |= {(window, place, key, -c) for place, (c, key) in enumerate(keys[:n], 1)}
    return ranked


def test_item_ranking_drops_rare_items_before_it_sorts_windows(spark, small_dir):
    plan = jobs.hot_items_topn(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "_bound" in plan and "broadcast" in plan


def test_change_points_are_sorted_in_as_many_partitions_as_set(spark, small_dir):
    """Spark would join them by their size in transit, a small part of what they take in memory."""
    plan = jobs.leaderboard(spark, small_dir)._jdf.queryExecution().toString()
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    assert f", {partitions}), REPARTITION_BY_NUM" in plan
