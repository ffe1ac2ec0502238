"""Reference SQL for the continuous jobs, for DuckDB over the raw tables.

A continuous job's final output equals its batch job over the rows the
stream keeps.  Each constant applies the keep rule row by row -- the
watermark before a row is the largest event time of all earlier rows
minus the disorder bound -- and then computes the batch result directly.
"""

from __future__ import annotations

from clickstream.plans.oracles import (
    ACCESS_ROWS,
    BEHAVIOR_ROWS,
    CLICK_ROWS,
    KEYED_RUNNING_SUM_SQL,
    LOGIN_FAIL_FULL_PATTERN_SQL,
    LOGIN_FAIL_ALERTS_SQL,
    LOGIN_ROWS,
    _offset,
    _with,
)

_PRIOR = "max(secs * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def _kept_sliding(rows: str, key: str, filt: str, delay: int, lateness: int, size: int, slide: int) -> str:
    n = size // slide
    return f"""
, w AS (SELECT *, {_PRIOR} - {delay} AS wm FROM {rows}),
x AS (SELECT {key}, wm, (secs * 1000 // {slide} + 1 + unnest(range({n}))) * {slide} AS window_end FROM w WHERE {filt}),
c AS (SELECT window_end, {key}, count(*) AS cnt FROM x WHERE wm IS NULL OR wm < window_end - 1 + {lateness} GROUP BY 1, 2)"""


HOT_ITEMS_TOPN_STREAM_SQL = _with(BEHAVIOR_ROWS) + _kept_sliding(
    "behavior", "item_id", "behavior = 'pv'", 500, 5000, 3_600_000, 300_000
) + """
SELECT window_end, rank::INTEGER AS rank, item_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank FROM c) WHERE rank <= 5"""

HOT_PAGES_TOPN_STREAM_SQL = _with(ACCESS_ROWS) + _kept_sliding(
    "access", "url", "true", 1000, 60000, 600_000, 5_000
) + """
SELECT window_end, rank::INTEGER AS rank, url, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rank FROM c) WHERE rank <= 3"""


def _kept_hourly(id_expr: str, delay: int) -> str:
    return _with(BEHAVIOR_ROWS) + f"""
, w AS (SELECT *, {_PRIOR} - {delay} AS wm, (secs // 3600 + 1) * 3600000 AS window_end FROM behavior)
SELECT window_end, count(DISTINCT {id_expr}) AS uv FROM w
WHERE behavior = 'pv' AND (wm IS NULL OR wm < window_end - 1) GROUP BY 1"""


HOURLY_UV_EXACT_STREAM_SQL = _kept_hourly("user_id", 500)
HOURLY_UV_BLOOM_STREAM_SQL = _kept_hourly(_offset("user_id"), 1)

_SEQ_NUMBERED = """
, sn AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, daynum ORDER BY seq) AS n_seq FROM clicks)"""

DAILY_CLICK_CAP_STREAM_SQL = _with(CLICK_ROWS) + _SEQ_NUMBERED + """
SELECT seq, user_id, ad_id, (DATE '1970-01-01' + daynum::INTEGER) AS day, n_seq AS click_no,
       CASE WHEN n_seq <= 100 THEN 'pass' WHEN n_seq = 101 THEN 'warn' ELSE 'drop' END AS status FROM sn"""

AD_BLACKLIST_WARNINGS_STREAM_SQL = _with(CLICK_ROWS) + _SEQ_NUMBERED + """
SELECT user_id, ad_id, (DATE '1970-01-01' + daynum::INTEGER) AS day, seq, 'Click over 100 times today.' AS msg
FROM sn WHERE n_seq = 101"""

AD_CLICKS_BY_PROVINCE_STREAM_SQL = _with(CLICK_ROWS) + _SEQ_NUMBERED + f"""
, w AS (SELECT *, {_PRIOR} - 1 AS wm FROM sn),
x AS (SELECT province, wm, (secs * 1000 // 5000 + 1 + unnest(range(720))) * 5000 AS window_end FROM w WHERE n_seq <= 100),
c AS (SELECT window_end, province, count(*) AS cnt FROM x WHERE wm IS NULL OR wm < window_end - 1 GROUP BY 1, 2)
SELECT strftime(make_timestamp(window_end * 1000), '%Y-%m-%d %H:%M:%S') || '.0' AS window_end, province, cnt FROM c"""

_KEPT_LOGINS = """
kept_logins AS (
  SELECT seq, user_id, ip, event_type, secs FROM (
    SELECT *, max(secs) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM logins)
  WHERE prior IS NULL OR prior - secs < 3
)"""


def _over_kept(sql: str) -> str:
    # the batch SQL reads ``logins``; point its event CTE at the kept rows instead
    base = LOGIN_ROWS.replace("  FROM logins\n)", "  FROM kept_logins\n)")
    return sql.replace(LOGIN_ROWS, base.replace("\nev AS (", _KEPT_LOGINS + ",\nev AS (", 1), 1)


LOGIN_FAIL_ALERTS_STREAM_SQL = _over_kept(LOGIN_FAIL_ALERTS_SQL)
LOGIN_FAIL_FULL_PATTERN_STREAM_SQL = _over_kept(LOGIN_FAIL_FULL_PATTERN_SQL)
KEYED_RUNNING_SUM_STREAM_SQL = KEYED_RUNNING_SUM_SQL

# Query name -> the SQL that states its final result.
BEHAVIOR_TOPIC_LANDING_SQL = f"""
WITH {BEHAVIOR_ROWS}
SELECT DISTINCT user_id, item_id, category_id, behavior, to_timestamp(secs) AS ts,
       CAST(to_timestamp(86400 * floor(secs / 86400)) AS DATE) AS day FROM behavior"""

PRINTED_WARNINGS_SQL = f"""
SELECT seq, 'black list> BlackListWarning(' || user_id || ',' || ad_id || ',' || msg || ')' AS line
FROM ({AD_BLACKLIST_WARNINGS_STREAM_SQL})"""

STREAM_ORACLE_SQL = {
    "printed_warnings": PRINTED_WARNINGS_SQL,
    "behavior_topic_landing": BEHAVIOR_TOPIC_LANDING_SQL,
    "hot_items_topn_stream": HOT_ITEMS_TOPN_STREAM_SQL,
    "hot_pages_topn_stream": HOT_PAGES_TOPN_STREAM_SQL,
    "hourly_uv_exact_stream": HOURLY_UV_EXACT_STREAM_SQL,
    "hourly_uv_bloom_stream": HOURLY_UV_BLOOM_STREAM_SQL,
    "daily_click_cap_stream": DAILY_CLICK_CAP_STREAM_SQL,
    "ad_blacklist_warnings_stream": AD_BLACKLIST_WARNINGS_STREAM_SQL,
    "ad_clicks_by_province_stream": AD_CLICKS_BY_PROVINCE_STREAM_SQL,
    "login_fail_alerts_stream": LOGIN_FAIL_ALERTS_STREAM_SQL,
    "login_fail_full_pattern_stream": LOGIN_FAIL_FULL_PATTERN_STREAM_SQL,
    "keyed_running_sum_stream": KEYED_RUNNING_SUM_STREAM_SQL,
}
