"""Run one job from the command line and write its result as a Parquet table.

    python -m clickstream.plans.cli hot_items_topn \\
        --data-dir /data/clickstream --output /out/hot_items \\
        --param top_n=5 --param size_ms=3600000 --param slide_ms=300000 \\
        --rejects /out/hot_items_rejects

``--param`` values are parsed as integers when they look like one.  A job
with several outputs (``click_cap_outputs``) writes each under ``--output``.
``--rejects`` also writes the rows of the job's raw input that did not
parse (``seq`` and the raw text), as the job's side output.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from clickstream.plans import jobs
from clickstream.sources.sinks import write_table
from clickstream.streaming import jobs as stream_jobs

# The raw input each job parses, for its reject side output.
INPUT_OF = {
    "behavior_msgs": [
        "windowed_count", "hot_items_topn", "hot_categories_topn", "leaderboard", "hourly_page_views",
        "behavior_mix_by_hour", "hourly_uv_exact", "bloom_distinct_count", "running_distinct_count",
        "hourly_uv_bloom", "bloom_offsets", "bloom_collision_report", "approx_hourly_uv", "window_count_upsert",
        "bounded_watermark", "allowed_lateness", "ingest_user_behavior", "update_count_store",
    ],
    "access_lines": ["page_window_counts", "hot_pages_topn", "page_leaderboard", "hot_pages_topn_revisions", "ingest_access_log"],
    "ad_click_lines": [
        "daily_click_cap", "ad_blacklist_warnings", "ad_clicks_by_province", "click_cap_daily_summary",
        "province_daily_clicks", "out_of_order_clicks", "ingest_ad_clicks", "click_cap_outputs",
    ],
    "login_lines": [
        "login_fail_alerts", "sequence_within", "login_fail_full_pattern", "sequence_followed_by",
        "sequence_not_next", "sequence_consecutive", "sequence_times", "late_logins", "ingest_logins",
    ],
}


def _job(name: str):
    for module in (jobs, stream_jobs):
        fn = getattr(module, name, None)
        if callable(fn) and "data_dir" in inspect.signature(fn).parameters:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a clickstream job")
    parser.add_argument("job")
    parser.add_argument("--data-dir", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--rejects")
    parser.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    parser.add_argument("--mode", default="errorifexists")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"clickstream-{args.job}").getOrCreate()
    result = _job(args.job)(spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if isinstance(result, dict):
        # a job with several outputs writes each to its own table under --output
        for name, df in result.items():
            write_table(df, f"{args.output.rstrip('/')}/{name}", args.mode)
    elif isinstance(result, str):
        print(result)
    else:
        write_table(result, args.output, args.mode)
    if args.rejects:
        source = next((t for t, names in INPUT_OF.items() if args.job in names or args.job.removesuffix("_stream") in names), None)
        if source is None:
            raise SystemExit(f"{args.job} has no raw input to reject from")
        write_table(jobs.rejects(spark, args.data_dir, source), args.rejects, args.mode)


if __name__ == "__main__":
    main()
