"""The continuous click cap: late clicks, freed days, clicks dated in the future, restarts. All clicks are made up."""

from collections import Counter

import pytest

from clickstream.sources.sinks import list_children
from clickstream.streaming import jobs
from clickstream.streaming.click_cap import CAPPED_SCHEMA, COUNTER_GROUPS, capped_clicks
from clickstream.streaming.replay import new_run_folder
from clickstream.streaming.stateful import rocksdb_state

DAY = 86_400
FIRST_DAY = 1_709_510_400
FAR_AHEAD = 4_102_444_800


def write_clicks(spark, folder, clicks):
    """``clicks``: user, ad and second of each, in arrival order."""
    lines = [(seq, f"{user},{ad},here,there,{second}") for seq, (user, ad, second) in enumerate(clicks)]
    spark.createDataFrame(lines, "seq bigint, line string").coalesce(1).write.mode("overwrite").parquet(f"{folder}/ad_click_lines.parquet")


def expected(clicks, cap):
    seen = Counter()
    for seq, (user, ad, second) in enumerate(clicks):
        group = user, ad, second // DAY
        seen[group] += 1
        yield seq, seen[group], "pass" if seen[group] <= cap else "warn" if seen[group] == cap + 1 else "drop"


@pytest.fixture
def clicks():
    """Three days of two users; every tenth click belongs to the first day, one is dated after today, one months ahead."""
    found = [(i % 2, 7, FIRST_DAY + i * DAY // 20) for i in range(60)]
    found[::10] = [(0, 7, FIRST_DAY + i) for i in range(6)]
    found[25] = (1, 7, FAR_AHEAD)
    found[45] = (1, 7, FIRST_DAY + 200 * DAY)
    return found


def labels(frame):
    return sorted((r.seq, r.click_no, r.status) for r in frame.collect())


def test_late_clicks_are_numbered_after_their_day_was_freed(spark, tmp_path, clicks):
    data = str(tmp_path)
    write_clicks(spark, data, clicks)
    for chunks in (1, 5):
        run = new_run_folder(spark, "cap-test")
        out = jobs.cap_clicks(spark, data, run, max_count=4, chunks=chunks, grace_ms=0)
        table = spark.read.schema(CAPPED_SCHEMA).parquet(out)
        assert labels(capped_clicks(table, 4)) == list(expected(clicks, 4))
        counted = {r.status: r["count"] for r in table.groupBy("status").count().collect()}
        assert ("late" in counted and counted["total"] >= 3) == (chunks > 1)


def test_a_second_run_in_the_same_folder_goes_on(spark, tmp_path, clicks):
    data, run = str(tmp_path), new_run_folder(spark, "cap-restart")
    for known in (25, 60, 60):
        write_clicks(spark, data, clicks[:known])
        found = jobs.daily_click_cap_stream(spark, data, max_count=4, chunks=2, run=run)
        assert labels(found) == list(expected(clicks[:known], 4))
    warnings = jobs.ad_blacklist_warnings_stream(spark, data, max_count=4, run=run)
    assert sorted(r.seq for r in warnings.collect()) == [s for s, _, status in expected(clicks, 4) if status == "warn"]


def test_only_the_last_chunk_is_followed_by_an_empty_batch(spark, tmp_path, clicks):
    run = new_run_folder(spark, "cap-batches")
    write_clicks(spark, str(tmp_path), clicks)
    jobs.cap_clicks(spark, str(tmp_path), run, chunks=3)
    assert len([name for name in list_children(spark, f"{run}/checkpoint/commits") if name.isdigit()]) <= 4


def test_province_counts_go_on_after_an_end_of_input(spark, tmp_path, clicks):
    data, run = str(tmp_path), new_run_folder(spark, "province-restart")
    for known in (25, 60):
        write_clicks(spark, data, clicks[:known])
        found = jobs.ad_clicks_by_province_stream(spark, data, max_count=4, chunks=1, run=run)
    whole = jobs.ad_clicks_by_province_stream(spark, data, max_count=4, chunks=1)
    assert sorted(found.collect()) == sorted(whole.collect())
    # every window is written once, so nothing needs sorting to find its latest count
    assert "Window [" not in found._jdf.queryExecution().toString()


def test_counters_of_a_day_share_state(spark, tmp_path):
    """Many users with one or two clicks each take a bounded number of state entries, and keep their own numbers."""
    data, run = str(tmp_path), new_run_folder(spark, "cap-groups")
    clicks = [(user % 700, 7, FIRST_DAY + user) for user in range(1_000)]
    write_clicks(spark, data, clicks)
    table = spark.read.schema(CAPPED_SCHEMA).parquet(jobs.cap_clicks(spark, data, run, max_count=1, chunks=2))
    assert labels(capped_clicks(table, 1)) == list(expected(clicks, 1))
    with rocksdb_state(spark):
        state = spark.read.format("statestore").option("stateVarName", "counted").load(f"{run}/checkpoint")
        assert 0 < state.select("key").distinct().count() <= COUNTER_GROUPS


def test_state_has_about_a_partition_per_core(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        with rocksdb_state(spark):
            assert int(spark.conf.get("spark.sql.shuffle.partitions")) == max(spark.sparkContext.defaultParallelism, 8)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
