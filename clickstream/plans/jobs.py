"""End-to-end batch jobs over a folder of raw tables.

Each job takes ``(spark, data_dir)`` plus its parameters, reads the raw
Parquet tables it needs from ``data_dir``, parses them with the ingest
parsers and returns the result as a DataFrame (lazy; nothing runs until the
caller writes or collects it).  Defaults are the production parameters:
1 h windows sliding 5 min and top 5 for items, 10 min sliding 5 s and top 3
for pages, a cap of 100 clicks per user, ad and day, and so on.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream.functions.fields import format_window_end, utc_day
from clickstream.functions.text import leaderboard_report
from clickstream.operators import clicks as clk
from clickstream.operators import lateness as late
from clickstream.operators import sequences as seqs
from clickstream.operators import visitors as vis
from clickstream.operators import visits
from clickstream.operators.ranking import sliding_window_topn, window_topn
from clickstream.operators.revisions import ranking_revisions
from clickstream.operators.running import keyed_running_sum as _keyed_running_sum
from clickstream.operators.windows import HOUR_MS, sliding_window_counts, tumbling_end, tumbling_window_counts
from clickstream.sources import tables as src
from clickstream.sources.sinks import VersionedTable
from clickstream.sources.topic import captured_messages

PAGE_VIEW = "pv"
ITEM_SIZE_MS, ITEM_SLIDE_MS = HOUR_MS, 300_000
PAGE_SIZE_MS, PAGE_SLIDE_MS = 600_000, 5_000
AD_SIZE_MS, AD_SLIDE_MS = HOUR_MS, 5_000


# ---------------------------------------------------------------- ingestion

def ingest_user_behavior(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Typed behaviour records; rejects via :func:`behavior_rejects`."""
    return src.behavior_records(spark, data_dir, strict)


def behavior_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.parsed_input(spark, data_dir, "behavior_msgs").rejects


def ingest_access_log(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return src.access_records(spark, data_dir, strict)


def ingest_ad_clicks(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return src.click_records(spark, data_dir, strict)


def ingest_logins(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return src.login_records(spark, data_dir, strict)


def topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of the captured behaviour topic, decoded as the live stream decodes them."""
    return captured_messages(src.read_table(spark, data_dir, "behavior_msgs"))


def rejected_lines_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, parsed rows and rejected rows of every raw input."""
    frames = []
    for name in src.RAW_TABLES:
        tagged = src.parsed_input(spark, data_dir, name).tagged
        # one pass per input: all rows and the ones that parse
        frames.append(
            tagged.agg(
                F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("_ok"), 1)).alias("valid")
            ).select(
                F.lit(name).alias("source"),
                F.col("rows").cast("bigint"),
                F.col("valid").cast("bigint"),
                (F.col("rows") - F.col("valid")).cast("bigint").alias("rejected"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- items

def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid behaviour rows whose behaviour is exactly 'pv'."""
    return ingest_user_behavior(spark, data_dir).where(F.col("behavior") == PAGE_VIEW)


def windowed_count(
    spark: SparkSession, data_dir: str, size_ms: int = ITEM_SIZE_MS, slide_ms: int = ITEM_SLIDE_MS
) -> DataFrame:
    """Page views per item in every sliding window: ``window_end, item_id, cnt``."""
    pv = page_views(spark, data_dir).select("item_id", F.unix_millis("ts").alias("ms"))
    return sliding_window_counts(pv, ["item_id"], "ms", size_ms, slide_ms)


def hot_items_topn(
    spark: SparkSession,
    data_dir: str,
    top_n: int = 5,
    size_ms: int = ITEM_SIZE_MS,
    slide_ms: int = ITEM_SLIDE_MS,
) -> DataFrame:
    """The ``top_n`` most viewed items per sliding window: ``window_end, rank, item_id, cnt``."""
    pv = page_views(spark, data_dir).select("item_id", F.unix_millis("ts").alias("ms"))
    return sliding_window_topn(pv, "item_id", top_n, "ms", size_ms, slide_ms)


def hot_categories_topn(
    spark: SparkSession,
    data_dir: str,
    top_n: int = 5,
    size_ms: int = ITEM_SIZE_MS,
    slide_ms: int = ITEM_SLIDE_MS,
) -> DataFrame:
    """The ``top_n`` most viewed categories per sliding window."""
    pv = page_views(spark, data_dir).select("category_id", F.unix_millis("ts").alias("ms"))
    counts = sliding_window_counts(pv, ["category_id"], "ms", size_ms, slide_ms)
    return window_topn(counts, "category_id", top_n)


def leaderboard(
    spark: SparkSession,
    data_dir: str,
    top_n: int = 5,
    time_label: str = "time",
    item_label: str = "item",
    count_label: str = "views",
) -> DataFrame:
    """Each item window's ranking as one text block: ``window_end, report``."""
    ranking = hot_items_topn(spark, data_dir, top_n)
    return leaderboard_report(
        ranking, "item_id", rank_prefix="No", time_label=time_label, key_label=item_label, count_label=count_label
    )


def hourly_page_views(spark: SparkSession, data_dir: str, size_ms: int = HOUR_MS) -> DataFrame:
    pv = page_views(spark, data_dir).select(F.unix_millis("ts").alias("ms"))
    return tumbling_window_counts(pv, [], "ms", size_ms, out="pv")


def behavior_mix_by_hour(spark: SparkSession, data_dir: str, size_ms: int = HOUR_MS) -> DataFrame:
    """Messages and distinct users per hour and behaviour value, spelled as parsed."""
    rows = ingest_user_behavior(spark, data_dir).withColumn("ms", F.unix_millis("ts"))
    return rows.groupBy(tumbling_end("ms", size_ms).alias("window_end"), "behavior").agg(
        F.count(F.lit(1)).alias("cnt"), F.count_distinct("user_id").alias("users")
    )


# ---------------------------------------------------------------- pages

def page_window_counts(
    spark: SparkSession, data_dir: str, size_ms: int = PAGE_SIZE_MS, slide_ms: int = PAGE_SLIDE_MS
) -> DataFrame:
    """Requests per url in every sliding window: ``window_end, url, cnt``."""
    req = ingest_access_log(spark, data_dir).select("url", F.unix_millis("ts").alias("ms"))
    return sliding_window_counts(req, ["url"], "ms", size_ms, slide_ms)


def hot_pages_topn(
    spark: SparkSession,
    data_dir: str,
    top_n: int = 3,
    size_ms: int = PAGE_SIZE_MS,
    slide_ms: int = PAGE_SLIDE_MS,
) -> DataFrame:
    """The ``top_n`` most requested urls per sliding window: ``window_end, rank, url, cnt``."""
    req = ingest_access_log(spark, data_dir).select("url", F.unix_millis("ts").alias("ms"))
    return sliding_window_topn(req, "url", top_n, "ms", size_ms, slide_ms)


def page_leaderboard(
    spark: SparkSession,
    data_dir: str,
    top_n: int = 3,
    time_label: str = "time",
    url_label: str = "url",
    count_label: str = "visits",
) -> DataFrame:
    ranking = hot_pages_topn(spark, data_dir, top_n)
    return leaderboard_report(
        ranking,
        "url",
        rank_prefix="Top",
        time_label=time_label,
        key_label=url_label,
        count_label=count_label,
        count_sep=" ",
    )


def hot_pages_topn_revisions(
    spark: SparkSession,
    data_dir: str,
    top_n: int = 3,
    delay_ms: int = 1_000,
    lateness_ms: int = 60_000,
    size_ms: int = PAGE_SIZE_MS,
    slide_ms: int = PAGE_SLIDE_MS,
) -> DataFrame:
    """Every ranking a page window emits: at close, then once per accepted late request.

    ``window_end, revision, rank, url, cnt``; revision 0 is the ranking at
    window close, revision k the one after the k-th accepted late request.
    """
    rows = late.with_watermark_before(ingest_access_log(spark, data_dir), delay_ms)
    return ranking_revisions(rows, "url", "string", top_n, size_ms, slide_ms, lateness_ms)


# ---------------------------------------------------------------- visitors

def _pv_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_views(spark, data_dir).select("seq", "user_id", "ts")


def hourly_uv_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return vis.exact_distinct_count(_pv_users(spark, data_dir))


def bloom_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return vis.bloom_distinct_count(_pv_users(spark, data_dir))


def running_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return vis.running_distinct_count(_pv_users(spark, data_dir))


def hourly_uv_bloom(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every page view, its hour's bitmap count so far: ``seq, window_end, uv``."""
    return vis.running_bloom_count(_pv_users(spark, data_dir))


def bloom_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return vis.distinct_offsets(ingest_user_behavior(spark, data_dir))


def bloom_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return vis.collision_report(_pv_users(spark, data_dir))


def approx_hourly_uv(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    return vis.approx_distinct_count(_pv_users(spark, data_dir), rsd=rsd)


def update_count_store(spark: SparkSession, data_dir: str, store_root: str) -> str:
    """Merge this run's hourly bitmap counts into a versioned count store; returns the new version's path.

    The store's first version is seeded from ``uv_count_store`` of
    ``data_dir`` when the store is empty.  Each run writes a new version, so
    rerunning with the same input yields the same table.
    """
    table = VersionedTable(spark, store_root)
    current = table.read()
    return table.write(window_count_upsert(spark, data_dir, current))


def window_count_upsert(spark: SparkSession, data_dir: str, store: DataFrame | None = None) -> DataFrame:
    """The count store after merging this run's hourly bitmap counts into it.

    ``store`` defaults to the ``uv_count_store`` table of ``data_dir``.
    """
    stored = store if store is not None else src.read_table(spark, data_dir, "uv_count_store")
    return vis.upsert_window_counts(stored, bloom_distinct_count(spark, data_dir))


# ---------------------------------------------------------------- ad clicks

def daily_click_cap(spark: SparkSession, data_dir: str, max_count: int = clk.DEFAULT_MAX_COUNT) -> DataFrame:
    """Every valid click numbered and labelled under the daily cap."""
    labelled = clk.label_clicks(ingest_ad_clicks(spark, data_dir), max_count)
    return labelled.select("seq", "user_id", "ad_id", "day", "click_no", "status")


def ad_blacklist_warnings(spark: SparkSession, data_dir: str, max_count: int = clk.DEFAULT_MAX_COUNT) -> DataFrame:
    labelled = clk.label_clicks(ingest_ad_clicks(spark, data_dir), max_count)
    return clk.blacklist_warnings(labelled, max_count)


def ad_clicks_by_province(
    spark: SparkSession,
    data_dir: str,
    max_count: int = clk.DEFAULT_MAX_COUNT,
    size_ms: int = AD_SIZE_MS,
    slide_ms: int = AD_SLIDE_MS,
) -> DataFrame:
    """Passed clicks per province per sliding window; the window end as text."""
    labelled = clk.label_clicks(ingest_ad_clicks(spark, data_dir), max_count)
    passed = clk.passed_clicks(labelled).select("province", F.unix_millis("ts").alias("ms"))
    counts = sliding_window_counts(passed, ["province"], "ms", size_ms, slide_ms)
    return counts.select(format_window_end("window_end").alias("window_end"), "province", "cnt")


def click_cap_outputs(
    spark: SparkSession,
    data_dir: str,
    max_count: int = clk.DEFAULT_MAX_COUNT,
    size_ms: int = AD_SIZE_MS,
    slide_ms: int = AD_SLIDE_MS,
) -> dict[str, DataFrame]:
    """The click cap's separate outputs from one labelling: labels, passed clicks, warnings, province counts."""
    labelled = clk.label_clicks(ingest_ad_clicks(spark, data_dir), max_count).persist(StorageLevel.MEMORY_AND_DISK)
    passed = clk.passed_clicks(labelled)
    counts = sliding_window_counts(passed.withColumn("ms", F.unix_millis("ts")), ["province"], "ms", size_ms, slide_ms)
    return {
        "labels": labelled.select("seq", "user_id", "ad_id", "day", "click_no", "status"),
        "passed": passed.select("seq", "user_id", "ad_id", "province", "city", "ts", "day"),
        "warnings": clk.blacklist_warnings(labelled, max_count),
        "province_counts": counts.select(format_window_end("window_end").alias("window_end"), "province", "cnt"),
    }


def click_cap_daily_summary(spark: SparkSession, data_dir: str, max_count: int = clk.DEFAULT_MAX_COUNT) -> DataFrame:
    return clk.daily_summary(clk.label_clicks(ingest_ad_clicks(spark, data_dir), max_count))


def province_daily_clicks(spark: SparkSession, data_dir: str, max_count: int = clk.DEFAULT_MAX_COUNT) -> DataFrame:
    return clk.province_daily(clk.label_clicks(ingest_ad_clicks(spark, data_dir), max_count))


def out_of_order_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks behind the largest earlier event time: ``seq, user_id, ad_id, ts, behind``."""
    return late.rows_behind(ingest_ad_clicks(spark, data_dir), 1, ["user_id", "ad_id"])


# ---------------------------------------------------------------- running totals

def keyed_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keyed_running_sum(src.read_table(spark, data_dir, "kv_updates"))


# ---------------------------------------------------------------- logins

def _login_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return seqs.sequence_positions(ingest_logins(spark, data_dir))


def login_fail_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return seqs.fail_pair_warnings(_login_events(spark, data_dir))


def sequence_within(spark: SparkSession, data_dir: str, bound_seconds: int = 3) -> DataFrame:
    return seqs.fail_pair_warnings(_login_events(spark, data_dir), within_seconds=bound_seconds)


def login_fail_full_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return seqs.full_login_pattern(_login_events(spark, data_dir))


def sequence_followed_by(spark: SparkSession, data_dir: str) -> DataFrame:
    return seqs.next_fail(_login_events(spark, data_dir))


def sequence_not_next(spark: SparkSession, data_dir: str) -> DataFrame:
    return seqs.fail_not_followed_by_fail(_login_events(spark, data_dir))


def login_takeover_alerts(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Successful logins right after ``n`` or more failed ones: a password may have been guessed."""
    return seqs.success_after_fails(seqs.sequence_positions(ingest_logins(spark, data_dir), persist=False), n)


def sequence_consecutive(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return seqs.consecutive_fails(_login_events(spark, data_dir), n)


def sequence_times(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return seqs.nth_later_success(_login_events(spark, data_dir), n)


# ---------------------------------------------------------------- lateness

def bounded_watermark(spark: SparkSession, data_dir: str, delay_ms: int = 500) -> DataFrame:
    return late.watermark_trace(ingest_user_behavior(spark, data_dir), delay_ms)


def allowed_lateness(
    spark: SparkSession,
    data_dir: str,
    disorder_ms: int = 500,
    lateness_ms: int = 5_000,
    size_ms: int = ITEM_SIZE_MS,
    slide_ms: int = ITEM_SLIDE_MS,
) -> DataFrame:
    """Page views that reach an item window after it fired: ``seq, window_end, label``.

    The watermark comes from all behaviours; only page views are labelled.
    """
    rows = late.with_watermark_before(ingest_user_behavior(spark, data_dir), disorder_ms)
    pv = rows.where(F.col("behavior") == PAGE_VIEW)
    return late.window_lateness_labels(pv, size_ms, slide_ms, lateness_ms)


def late_logins(spark: SparkSession, data_dir: str, bound_seconds: int = 3) -> DataFrame:
    return late.rows_behind(ingest_logins(spark, data_dir), bound_seconds, ["user_id", "event_type"])


def disorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return late.disorder_profile(
        {
            "behavior_msgs": ingest_user_behavior(spark, data_dir),
            "access_lines": ingest_access_log(spark, data_dir),
            "ad_click_lines": ingest_ad_clicks(spark, data_dir),
            "login_lines": ingest_logins(spark, data_dir),
        }
    )


# ---------------------------------------------------------------- side outputs

def rejects(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Rejected rows (``seq`` and the raw text) of raw table ``name``."""
    return src.parsed_input(spark, data_dir, name).rejects


# ------------------------------------------------------------------ items and visitors by day

FUNNEL_STEPS = ("pv", "cart", "fav", "buy")


def item_behavior_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and UTC day, its views, carts, favourites and buys, and buys per view."""
    rows = ingest_user_behavior(spark, data_dir).where(F.col("behavior").isin(*FUNNEL_STEPS))
    counts = [F.count_if(F.col("behavior") == step).alias(step) for step in FUNNEL_STEPS]
    funnel = rows.groupBy("item_id", utc_day("ts").alias("day")).agg(*counts)
    return funnel.withColumn("conversion", F.when(F.col("pv") > 0, F.col("buy") / F.col("pv")))


def page_unique_hosts_by_hour(spark: SparkSession, data_dir: str, size_ms: int = HOUR_MS) -> DataFrame:
    """Distinct client addresses per URL and hour."""
    rows = ingest_access_log(spark, data_dir).select(tumbling_end(F.unix_millis("ts"), size_ms).alias("window_end"), "url", "ip")
    return rows.distinct().groupBy("window_end", "url").agg(F.count(F.lit(1)).alias("hosts"))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the visitors first seen on a day, how many view a page on each later day."""
    days = page_views(spark, data_dir).select("user_id", utc_day("ts").alias("day")).distinct()
    first = days.groupBy("user_id").agg(F.min("day").alias("first_day"))
    cohorts = first.groupBy("first_day").agg(F.count(F.lit(1)).alias("size"))
    back = days.join(first, "user_id").groupBy("first_day", "day").agg(F.count(F.lit(1)).alias("visitors"))
    return back.join(cohorts, "first_day").select("first_day", "day", "visitors", (F.col("visitors") / F.col("size")).alias("share"))


# ------------------------------------------------------------------ visits and purchases

def user_sessions(spark: SparkSession, data_dir: str, idle_seconds: int = visits.IDLE_SECONDS) -> DataFrame:
    """Every user's visits, with their length, the items seen and the purchases made."""
    return visits.user_sessions(ingest_user_behavior(spark, data_dir), idle_seconds)


def buy_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with the buyer's latest earlier view of the item and the seconds in between."""
    return visits.attributed_purchases(ingest_user_behavior(spark, data_dir))
