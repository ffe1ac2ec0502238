"""Hand-made rows for cases the generated tables rarely or never hit."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickstream.functions.bloom import bloom_offset
from clickstream.functions.fields import format_window_end
from clickstream.operators import clicks, lateness, sequences, visitors
from clickstream.operators.running import keyed_running_sum
from clickstream.operators.windows import sliding_window_counts
from clickstream.sources import ingest


def ts_rows(spark, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("ts", F.timestamp_seconds("secs")).drop("secs")


def test_window_boundary(spark):
    df = spark.createDataFrame([(1, 3600 * 1000)], "item_id bigint, ms bigint")
    ends = sorted(r.window_end for r in sliding_window_counts(df, ["item_id"], "ms", 3_600_000, 300_000).collect())
    assert len(ends) == 12
    assert ends[0] == 3_900_000 and ends[-1] == 7_200_000
    assert 3_600_000 not in ends


@pytest.mark.parametrize("uid,offset", [(0, 48), (149, 185558), (937166, 5543688), (1234567890123, 134946931), (-5, 2798)])
def test_hash_values(spark, uid, offset):
    assert spark.range(1).select(bloom_offset(F.lit(uid).cast("bigint")).alias("o")).first().o == offset


def test_hash_collision(spark):
    views = ts_rows(spark, [(1, 1386072, 10), (2, 3000800, 20)], "seq bigint, user_id bigint, secs bigint")
    exact = visitors.exact_distinct_count(views).first().uv
    bloom = visitors.bloom_distinct_count(views).first().uv
    report = visitors.collision_report(views).first()
    assert (exact, bloom) == (2, 1)
    assert (report.lost, report.colliding_users) == (1, 2)


def test_running_distinct(spark):
    views = ts_rows(spark, [(1, 1, 10), (2, 2, 11), (3, 1, 12), (4, 3, 13)], "seq bigint, user_id bigint, secs bigint")
    got = [r.uv for r in visitors.running_distinct_count(views).orderBy("seq").collect()]
    assert got == [1, 2, 2, 3]


def test_cap_and_midnight(spark):
    rows = [(i, 11, 3, "p", "c", s) for i, s in enumerate([1, 2, 3, 4, 86400], start=1)]
    rows.append((6, 11, 4, "p", "c", 5))  # the capped user on another ad
    df = ts_rows(spark, rows, "seq bigint, user_id bigint, ad_id bigint, province string, city string, secs bigint")
    labelled = {r.seq: r.status for r in clicks.label_clicks(df, max_count=2).collect()}
    assert labelled == {1: "pass", 2: "pass", 3: "warn", 4: "drop", 5: "pass", 6: "pass"}
    summary = {r.day: (r.clicks, r.passed, r.dropped, r.warnings) for r in clicks.daily_summary(clicks.label_clicks(df, 2)).collect()}
    assert summary[dt.date(1970, 1, 1)] == (5, 3, 2, 1)


def _events(spark, types, gap=1):
    rows = [(i, 11, "10.0.0.1", t, i * gap) for i, t in enumerate(types, start=1)]
    df = ts_rows(spark, rows, "seq bigint, user_id bigint, ip string, event_type string, secs bigint")
    return sequences.sequence_positions(df, persist=False)


@pytest.mark.parametrize(
    "pattern,warnings,branches",
    [
        ("FSF", 0, []),
        ("FFF", 2, []),
        ("FFSS", 1, []),
        ("FFSF", 1, [0]),
        ("FFSSSF", 1, [0]),
        ("FFSSSSF", 1, [0, 3]),
    ],
)
def test_login_sequences(spark, pattern, warnings, branches):
    ev = _events(spark, ["fail" if c == "F" else "success" for c in pattern])
    assert sequences.fail_pair_warnings(ev).count() == warnings
    assert sorted(r.branch for r in sequences.full_login_pattern(ev).collect()) == branches


def test_time_bound(spark):
    far = _events(spark, ["fail", "fail"], gap=3)
    near = _events(spark, ["fail", "fail"], gap=2)
    assert sequences.fail_pair_warnings(far, within_seconds=3).count() == 0
    assert sequences.fail_pair_warnings(near, within_seconds=3).count() == 1


def test_other_spellings_separate_fails(spark):
    ev = _events(spark, ["fail", "FAIL", "fail", "failed", "fail "])
    assert sequences.fail_pair_warnings(ev).count() == 0
    assert sequences.next_fail(ev).count() == 1


def test_followed_by_skips_others(spark):
    ev = _events(spark, ["fail", "success", "success", "fail"])
    row = sequences.next_fail(ev).first()
    assert (row.first_seq, row.next_seq, row.gap) == (1, 4, 3)


def test_times_counts_only_successes(spark):
    ev = _events(spark, ["fail", "success", "fail", "success", "logout", "success"])
    got = {r.fail_seq: r.third_seq for r in sequences.nth_later_success(ev, 3).collect()}
    assert got == {1: 6}


def test_lateness_labels(spark):
    # arrivals at 1, 12, 4, 17, 5 s; tumbling 10 s; disorder 1 s; lateness 5 s
    rows = [(i, s) for i, s in enumerate([1, 12, 4, 17, 5], start=1)]
    df = ts_rows(spark, rows, "seq bigint, secs bigint")
    stamped = lateness.with_watermark_before(df, 1000)
    labels = {(r.seq, r.window_end): r.label for r in lateness.window_lateness_labels(stamped, 10_000, 10_000, 5_000).collect()}
    assert labels == {(3, 10_000): "late_accepted", (5, 10_000): "dropped"}


def test_running_sum_with_nulls(spark):
    df = spark.createDataFrame(
        [(1, 1, None), (2, 1, 3), (3, 2, 7), (4, 1, 5), (5, 1, None), (6, 2, -4)], "seq bigint, key bigint, value bigint"
    )
    got = {r.seq: r.running_sum for r in keyed_running_sum(df).collect()}
    assert got == {1: None, 2: 3, 3: 7, 4: 8, 5: 8, 6: 3}


def test_running_sum_across_blocks(spark):
    # a hot key spread over many seq blocks gives the same totals as a plain window
    rows = [(i, i % 3, i) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "seq bigint, key bigint, value bigint")
    got = {r.seq: r.running_sum for r in keyed_running_sum(df, seq_block_width=7).collect()}
    expect, totals = {}, {}
    for seq, key, value in rows:
        totals[key] = totals.get(key, 0) + value
        expect[seq] = totals[key]
    assert got == expect


# Made-up raw lines for the parser cases.
@pytest.mark.parametrize(
    "line,ok",
    [
        ("11,501,7,pv,1704067200", True),
        ("11,501,7,pv,1704067200,x", True),
        (" 11 ,+501,7,pv, 1704067200", True),
        ("", False),
        ("11,501,7", False),
        ("u11,501,7,pv,1704067200", False),
        ("11,501,7.0,pv,1704067200", False),
        ("11,501,0x1F,pv,1704067200", False),
        ("11,501,12e3,pv,1704067200", False),
        ("11,501,99999999999,pv,1704067200", False),
        ("11;501;7;pv;1704067200", False),
        (None, False),
    ],
)
def test_behavior_parser(spark, line, ok):
    df = spark.createDataFrame([(1, line)], "seq bigint, value string")
    parsed = ingest.parse_user_behavior(df)
    assert (parsed.valid.count(), parsed.rejects.count()) == ((1, 0) if ok else (0, 1))


@pytest.mark.parametrize(
    "line,ok",
    [
        ("10.0.0.8 - - 01/01/2024:00:00:07 +0000 GET /page/9", True),
        ("10.0.0.8 - - 1/1/2024:0:0:7 -0500 get /page/9 200 12 agent", True),
        ("10.0.0.8 - - 32/01/2024:00:00:07 +0000 GET /page/9", False),
        ("10.0.0.8 - - 29/02/2023:00:00:07 +0000 GET /page/9", False),
        ("10.0.0.8 - - 01/01/2024:24:00:00 +0000 GET /page/9", False),
        ("10.0.0.8 - - 01/Jan/2024:00:00:07 +0000 GET /page/9", False),
        ("10.0.0.8  - - 01/01/2024:00:00:07 +0000 GET /page/9", False),
        ("10.0.0.8\t-\t-\t01/01/2024:00:00:07\t+0000\tGET\t/page/9", False),
        ("10.0.0.8 - - 01/01/2024:00:00:07", False),
    ],
)
def test_access_parser(spark, line, ok):
    df = spark.createDataFrame([(1, line)], "seq bigint, line string")
    assert ingest.parse_access_log(df).valid.count() == (1 if ok else 0)


def test_strict_mode_fails_on_bad_line(spark):
    df = spark.createDataFrame([(1, "11,501,7,pv,1704067200"), (2, "broken")], "seq bigint, value string")
    with pytest.raises(Exception, match="seq 2"):
        ingest.parse_user_behavior(df, strict=True).valid.collect()


def test_empty_input_keeps_schema(spark):
    df = spark.createDataFrame([], "seq bigint, value string")
    out = ingest.parse_user_behavior(df).valid
    assert out.count() == 0
    assert out.columns == ["seq", "user_id", "item_id", "category_id", "behavior", "ts"]


def test_format_window_end(spark):
    got = spark.range(1).select(format_window_end(F.lit(1709514005000)).alias("s")).first().s
    assert got == "2024-03-04 01:00:05.0"


def test_positions_with_small_super_blocks(spark):
    from clickstream.operators.ordered import ordered_positions, running_max, seq_block

    rows = [(i, i % 2, (i * 37) % 101) for i in range(1, 300)]
    df = spark.createDataFrame(rows, "seq bigint, key bigint, value bigint")
    got = ordered_positions(
        df, ["key"], ["seq"], seq_block("seq", 3), position="pos", sums={"total": "value"}, fanout=2, levels=3
    )
    pos, total, expect_pos, expect_total = {}, {}, {}, {}
    for r in got.collect():
        pos[r.seq], total[r.seq] = r.pos, r.total
    counts, sums = {}, {}
    for seq, key, value in rows:
        counts[key] = counts.get(key, 0) + 1
        sums[key] = sums.get(key, 0) + value
        expect_pos[seq], expect_total[seq] = counts[key], sums[key]
    assert (pos, total) == (expect_pos, expect_total)
    prior = {r.seq: r.m for r in running_max(df, "value", "m", block=seq_block("seq", 3), fanout=2, levels=3).collect()}
    best, expect_prior = None, {}
    for seq, _, value in rows:
        expect_prior[seq] = best
        best = value if best is None else max(best, value)
    assert prior == expect_prior


def test_count_store_rerun_is_idempotent(spark, small_dir, tmp_path):
    from clickstream.plans import jobs
    from clickstream.sources.sinks import VersionedTable

    root = str(tmp_path / "store")
    first = jobs.update_count_store(spark, small_dir, root)
    second = jobs.update_count_store(spark, small_dir, root)
    assert first != second
    a = sorted(tuple(r) for r in spark.read.parquet(first).collect())
    b = sorted(tuple(r) for r in spark.read.parquet(second).collect())
    assert a == b
    assert VersionedTable(spark, root).versions() == [1, 2]


def test_click_cap_outputs_agree(spark, small_dir):
    from clickstream.plans import jobs

    out = jobs.click_cap_outputs(spark, small_dir)
    labels = out["labels"]
    assert out["passed"].count() == labels.where("status = 'pass'").count()
    assert out["warnings"].count() == labels.where("status = 'warn'").count()
