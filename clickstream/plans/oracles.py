"""Reference SQL for the batch jobs, written for DuckDB over the raw tables.

Each constant states what one job returns, by brute force and with plain
window functions, so tests can compare the Spark plan (change-point
windows, two-level running numbers, positional joins) with a direct
formulation.  The raw tables are registered as views under their own names
(``behavior_msgs``, ``access_lines``, ``ad_click_lines``, ``login_lines``,
``kv_updates``, ``uv_count_store``).  Times are kept as epoch seconds.
"""

from __future__ import annotations

_INT = "CASE WHEN regexp_full_match({x}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({x}) AS {t}) END"


def _int(x: str, t: str = "BIGINT") -> str:
    return _INT.format(x=x, t=t)


# Valid behaviour messages: seq, user_id, item_id, category_id, behavior, secs.
BEHAVIOR_ROWS = f"""
behavior AS (
  SELECT * FROM (
    SELECT seq, {_int('a[1]')} AS user_id, {_int('a[2]')} AS item_id, {_int('a[3]', 'INTEGER')} AS category_id,
           a[4] AS behavior, {_int('a[5]')} AS secs
    FROM (SELECT seq, string_split(value, ',') AS a FROM behavior_msgs WHERE value IS NOT NULL)
    WHERE len(a) >= 5)
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND secs IS NOT NULL
),
pv AS (SELECT * FROM behavior WHERE behavior = 'pv')"""

# Valid access log lines: seq, ip, user_id, secs, method, url.
ACCESS_ROWS = r"""
access_parts AS (
  SELECT seq, a, regexp_extract(a[4], '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}):([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$',
                                ['d', 'mo', 'y', 'h', 'mi', 's']) AS p
  FROM (SELECT seq, string_split(line, ' ') AS a FROM access_lines WHERE line IS NOT NULL)
  WHERE len(a) >= 7
),
access AS (
  SELECT seq, a[1] AS ip, 'null' AS user_id, epoch(t)::BIGINT AS secs, a[6] AS method, a[7] AS url FROM (
    SELECT seq, a, try_cast(printf('%04d-%02d-%02d %02d:%02d:%02d', p.y::INT, p.mo::INT, p.d::INT,
                                   p.h::INT, p.mi::INT, p.s::INT) AS TIMESTAMP) AS t
    FROM access_parts
    WHERE p.y <> '' AND p.h::INT <= 23 AND p.mi::INT <= 59 AND p.s::INT <= 59)
  WHERE t IS NOT NULL
)"""

# Valid ad clicks: seq, user_id, ad_id, province, city, secs, day.
CLICK_ROWS = f"""
clicks AS (
  SELECT *, (secs // 86400) AS daynum FROM (
    SELECT seq, {_int('a[1]')} AS user_id, {_int('a[2]')} AS ad_id, a[3] AS province, a[4] AS city,
           {_int('a[5]')} AS secs
    FROM (SELECT seq, string_split(line, ',') AS a FROM ad_click_lines WHERE line IS NOT NULL)
    WHERE len(a) >= 5)
  WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND secs IS NOT NULL
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, daynum ORDER BY secs, seq) AS click_no FROM clicks
)"""

# Valid logins with per-user positions: seq, user_id, ip, event_type, secs, pos, fail.
LOGIN_ROWS = f"""
logins AS (
  SELECT * FROM (
    SELECT seq, {_int('a[1]')} AS user_id, a[2] AS ip, a[3] AS event_type, {_int('a[4]')} AS secs
    FROM (SELECT seq, string_split(line, ',') AS a FROM login_lines WHERE line IS NOT NULL)
    WHERE len(a) >= 4)
  WHERE user_id IS NOT NULL AND secs IS NOT NULL
),
ev AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY secs, seq) AS pos,
         coalesce(event_type = 'fail', false) AS fail, coalesce(event_type = 'success', false) AS success
  FROM logins
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


def _offset(x: str) -> str:
    return (
        f"list_reduce(list_prepend(0::BIGINT, [ascii(c)::BIGINT for c in string_split(CAST({x} AS VARCHAR), '')]), "
        "lambda h, c: (h * 61 + c) % 536870912)"
    )


def _sliding(rows: str, key: str, size_ms: int, slide_ms: int) -> str:
    n = size_ms // slide_ms
    return f"""
SELECT window_end, {key}, count(*) AS cnt FROM (
  SELECT (secs * 1000 // {slide_ms} + 1 + unnest(range({n}))) * {slide_ms} AS window_end, {key} FROM {rows})
GROUP BY window_end, {key}"""


WINDOWED_COUNT_SQL = _with(BEHAVIOR_ROWS) + _sliding("pv", "item_id", 3_600_000, 300_000)

HOT_ITEMS_TOPN_SQL = _with(BEHAVIOR_ROWS, f"c AS ({_sliding('pv', 'item_id', 3_600_000, 300_000)})") + """
SELECT window_end, rank::INTEGER AS rank, item_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank FROM c)
WHERE rank <= 5"""

HOT_CATEGORIES_TOPN_SQL = _with(BEHAVIOR_ROWS, f"c AS ({_sliding('pv', 'category_id', 3_600_000, 300_000)})") + """
SELECT window_end, rank::INTEGER AS rank, category_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, category_id) AS rank FROM c)
WHERE rank <= 5"""

PAGE_WINDOW_COUNTS_SQL = _with(ACCESS_ROWS) + _sliding("access", "url", 600_000, 5_000)

HOT_PAGES_TOPN_SQL = _with(ACCESS_ROWS, f"c AS ({_sliding('access', 'url', 600_000, 5_000)})") + """
SELECT window_end, rank::INTEGER AS rank, url, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rank FROM c)
WHERE rank <= 3"""

HOURLY_PAGE_VIEWS_SQL = _with(BEHAVIOR_ROWS) + """
SELECT (secs // 3600 + 1) * 3600000 AS window_end, count(*) AS pv FROM pv GROUP BY 1"""

BEHAVIOR_MIX_BY_HOUR_SQL = _with(BEHAVIOR_ROWS) + """
SELECT (secs // 3600 + 1) * 3600000 AS window_end, behavior, count(*) AS cnt, count(DISTINCT user_id) AS users
FROM behavior GROUP BY 1, 2"""

HOURLY_UV_EXACT_SQL = _with(BEHAVIOR_ROWS) + """
SELECT (secs // 3600 + 1) * 3600000 AS window_end, count(DISTINCT user_id) AS uv FROM pv GROUP BY 1"""

BLOOM_DISTINCT_COUNT_SQL = _with(BEHAVIOR_ROWS) + f"""
SELECT (secs // 3600 + 1) * 3600000 AS window_end, count(DISTINCT {_offset('user_id')}) AS uv FROM pv GROUP BY 1"""

BLOOM_OFFSETS_SQL = _with(BEHAVIOR_ROWS) + f"""
SELECT user_id, {_offset('user_id')} AS "offset" FROM (SELECT DISTINCT user_id FROM behavior)"""

BLOOM_COLLISION_REPORT_SQL = _with(BEHAVIOR_ROWS) + f"""
, u AS (SELECT DISTINCT (secs // 3600 + 1) * 3600000 AS window_end, user_id FROM pv),
o AS (SELECT window_end, {_offset('user_id')} AS off, count(*) AS users FROM u GROUP BY 1, 2)
SELECT window_end, sum(users)::BIGINT AS exact_uv, count(*) AS bloom_uv, (sum(users) - count(*))::BIGINT AS lost,
       coalesce(sum(CASE WHEN users > 1 THEN users END), 0)::BIGINT AS colliding_users
FROM o GROUP BY 1"""


def _running_distinct(id_expr: str) -> str:
    return _with(BEHAVIOR_ROWS) + f"""
, h AS (SELECT seq, secs, (secs // 3600 + 1) * 3600000 AS window_end, {id_expr} AS vid FROM pv),
f AS (SELECT *, row_number() OVER (PARTITION BY window_end, vid ORDER BY secs, seq) = 1 AS first FROM h)
SELECT seq, window_end,
       sum(first::INT) OVER (PARTITION BY window_end ORDER BY secs, seq ROWS UNBOUNDED PRECEDING)::BIGINT AS uv
FROM f"""


RUNNING_DISTINCT_COUNT_SQL = _running_distinct("user_id")
HOURLY_UV_BLOOM_SQL = _running_distinct(_offset("user_id"))

WINDOW_COUNT_UPSERT_SQL = _with(BEHAVIOR_ROWS) + f"""
, fresh AS (SELECT (secs // 3600 + 1) * 3600000 AS window_end, count(DISTINCT {_offset('user_id')}) AS uv
            FROM pv GROUP BY 1)
SELECT coalesce(f.window_end, s.window_end) AS window_end, coalesce(f.uv, s.uv) AS uv
FROM uv_count_store s FULL OUTER JOIN fresh f ON s.window_end = f.window_end"""

DAILY_CLICK_CAP_SQL = _with(CLICK_ROWS) + """
SELECT seq, user_id, ad_id, (DATE '1970-01-01' + daynum::INTEGER) AS day, click_no,
       CASE WHEN click_no <= 100 THEN 'pass' WHEN click_no = 101 THEN 'warn' ELSE 'drop' END AS status
FROM numbered"""

AD_BLACKLIST_WARNINGS_SQL = _with(CLICK_ROWS) + """
SELECT user_id, ad_id, (DATE '1970-01-01' + daynum::INTEGER) AS day, seq, 'Click over 100 times today.' AS msg
FROM numbered WHERE click_no = 101"""

AD_CLICKS_BY_PROVINCE_SQL = _with(CLICK_ROWS, "passed AS (SELECT * FROM numbered WHERE click_no <= 100)") + """
SELECT strftime(make_timestamp(window_end * 1000), '%Y-%m-%d %H:%M:%S') || '.0' AS window_end, province, cnt FROM (
""" + _sliding("passed", "province", 3_600_000, 5_000) + ")"

CLICK_CAP_DAILY_SUMMARY_SQL = _with(CLICK_ROWS) + """
SELECT (DATE '1970-01-01' + daynum::INTEGER) AS day, count(*) AS clicks,
       count(*) FILTER (WHERE click_no <= 100) AS passed, count(*) FILTER (WHERE click_no > 100) AS dropped,
       count(*) FILTER (WHERE click_no = 101) AS warnings
FROM numbered GROUP BY daynum"""

PROVINCE_DAILY_CLICKS_SQL = _with(CLICK_ROWS) + """
SELECT (DATE '1970-01-01' + daynum::INTEGER) AS day, province, count(*) AS clicks,
       count(*) FILTER (WHERE click_no <= 100) AS passed, count(*) FILTER (WHERE click_no > 100) AS dropped
FROM numbered GROUP BY daynum, province"""

OUT_OF_ORDER_CLICKS_SQL = _with(CLICK_ROWS) + """
SELECT seq, user_id, ad_id, make_timestamp(secs * 1000000) AS ts, prior - secs AS behind FROM (
  SELECT *, max(secs) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM clicks)
WHERE prior - secs >= 1"""

KEYED_RUNNING_SUM_SQL = """
SELECT seq, key, sum(value) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS running_sum
FROM kv_updates"""

_PAIRS = """
pairs AS (
  SELECT a.user_id, a.seq AS first_seq, b.seq AS last_seq, a.secs AS first_fail_time, b.secs AS last_fail_time,
         b.pos AS b_pos
  FROM ev a JOIN ev b ON a.user_id = b.user_id AND b.pos = a.pos + 1
  WHERE a.fail AND b.fail
)"""

LOGIN_FAIL_ALERTS_SQL = _with(LOGIN_ROWS, _PAIRS) + """
SELECT user_id, first_seq, last_seq, first_fail_time, last_fail_time, 'login fail' AS warn_msg FROM pairs"""

SEQUENCE_WITHIN_SQL = LOGIN_FAIL_ALERTS_SQL + " WHERE last_fail_time - first_fail_time < 3"

LOGIN_FAIL_FULL_PATTERN_SQL = _with(LOGIN_ROWS, _PAIRS) + """
, anchors AS (
  SELECT p.*, 0 AS branch, p.b_pos AS anchor FROM pairs p
  UNION ALL
  SELECT p.*, 3 AS branch, (
    SELECT s.pos FROM ev s WHERE s.user_id = p.user_id AND s.success AND s.pos > p.b_pos
    ORDER BY s.pos LIMIT 1 OFFSET 2) AS anchor
  FROM pairs p
)
SELECT user_id, first_seq, branch::INTEGER AS branch, last_seq, first_fail_time, last_fail_time,
       'login fail' AS warn_msg
FROM anchors x
WHERE anchor IS NOT NULL
  AND EXISTS (SELECT 1 FROM ev n WHERE n.user_id = x.user_id AND n.pos = x.anchor + 1 AND NOT n.fail)
  AND EXISTS (SELECT 1 FROM ev l WHERE l.user_id = x.user_id AND l.pos > x.anchor + 1 AND l.fail)"""

SEQUENCE_FOLLOWED_BY_SQL = _with(LOGIN_ROWS) + """
, f AS (SELECT *, lead(seq) OVER w AS next_seq, lead(secs) OVER w AS next_secs FROM ev WHERE fail
        WINDOW w AS (PARTITION BY user_id ORDER BY secs, seq))
SELECT user_id, seq AS first_seq, next_seq, next_secs - secs AS gap FROM f WHERE next_seq IS NOT NULL"""

SEQUENCE_NOT_NEXT_SQL = _with(LOGIN_ROWS) + """
, n AS (SELECT *, lead(seq) OVER w AS next_seq, lead(event_type) OVER w AS next_event_type,
               lead(fail) OVER w AS next_fail
        FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY secs, seq))
SELECT user_id, seq, next_seq, next_event_type FROM n WHERE fail AND next_seq IS NOT NULL AND NOT next_fail"""

SEQUENCE_CONSECUTIVE_SQL = _with(LOGIN_ROWS) + """
, r AS (SELECT *, sum(fail::INT) OVER (PARTITION BY user_id ORDER BY secs, seq
                                       ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS fails3,
               lead(seq, 2) OVER (PARTITION BY user_id ORDER BY secs, seq) AS last_seq,
               lead(secs, 2) OVER (PARTITION BY user_id ORDER BY secs, seq) AS last_secs
        FROM ev)
SELECT user_id, seq AS first_seq, last_seq, secs AS first_fail_time, last_secs AS last_fail_time
FROM r WHERE fail AND fails3 = 3"""

SEQUENCE_TIMES_SQL = _with(LOGIN_ROWS) + """
, s AS (SELECT user_id, seq, secs, pos, row_number() OVER (PARTITION BY user_id ORDER BY pos) AS k FROM ev WHERE success),
f AS (SELECT e.user_id, e.seq, e.secs, (SELECT count(*) FROM ev x WHERE x.user_id = e.user_id AND x.success
                                         AND x.pos < e.pos) AS before FROM ev e WHERE e.fail)
SELECT f.user_id, f.seq AS fail_seq, s.seq AS third_seq, s.secs - f.secs AS span
FROM f JOIN s ON s.user_id = f.user_id AND s.k = f.before + 3"""

BOUNDED_WATERMARK_SQL = _with(BEHAVIOR_ROWS) + """
SELECT seq, secs * 1000 AS event_ms, max(secs * 1000) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) - 500 AS watermark
FROM behavior"""

ALLOWED_LATENESS_SQL = _with(BEHAVIOR_ROWS) + """
, w AS (SELECT *, max(secs * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 500 AS wm
        FROM behavior),
x AS (SELECT seq, wm, (secs * 1000 // 300000 + 1 + unnest(range(12))) * 300000 AS window_end
      FROM w WHERE behavior = 'pv' AND wm IS NOT NULL)
SELECT seq, window_end, CASE WHEN wm < window_end - 1 + 5000 THEN 'late_accepted' ELSE 'dropped' END AS label
FROM x WHERE wm >= window_end - 1"""

LATE_LOGINS_SQL = _with(LOGIN_ROWS) + """
SELECT seq, user_id, event_type, make_timestamp(secs * 1000000) AS ts, prior - secs AS behind FROM (
  SELECT *, max(secs) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM logins)
WHERE prior - secs >= 3"""


def _lag_rows(name: str, rows: str) -> str:
    return f"""SELECT '{name}' AS source, greatest(coalesce(
      max(secs) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - secs, 0), 0) AS lag FROM {rows}"""


DISORDER_PROFILE_SQL = _with(BEHAVIOR_ROWS, ACCESS_ROWS, CLICK_ROWS, LOGIN_ROWS) + f"""
, lags AS ({_lag_rows('behavior_msgs', 'behavior')} UNION ALL {_lag_rows('access_lines', 'access')}
           UNION ALL {_lag_rows('ad_click_lines', 'clicks')} UNION ALL {_lag_rows('login_lines', 'logins')})
SELECT source, count(*) AS valid, count(*) FILTER (WHERE lag > 0) AS behind_0s,
       count(*) FILTER (WHERE lag >= 1) AS behind_1s, count(*) FILTER (WHERE lag >= 3) AS behind_3s,
       count(*) FILTER (WHERE lag >= 60) AS behind_60s, count(*) FILTER (WHERE lag >= 3600) AS behind_3600s,
       max(lag)::BIGINT AS max_lag
FROM lags GROUP BY source"""

INGEST_USER_BEHAVIOR_SQL = _with(BEHAVIOR_ROWS) + """
SELECT seq, user_id, item_id, category_id, behavior, make_timestamp(secs * 1000000) AS ts FROM behavior"""

INGEST_ACCESS_LOG_SQL = _with(ACCESS_ROWS) + """
SELECT seq, ip, user_id, make_timestamp(secs * 1000000) AS ts, method, url FROM access"""

INGEST_AD_CLICKS_SQL = _with(CLICK_ROWS) + """
SELECT seq, user_id, ad_id, province, city, make_timestamp(secs * 1000000) AS ts FROM clicks"""

INGEST_LOGINS_SQL = _with(LOGIN_ROWS) + """
SELECT seq, user_id, ip, event_type, make_timestamp(secs * 1000000) AS ts FROM logins"""

REJECTED_LINES_SUMMARY_SQL = _with(BEHAVIOR_ROWS, ACCESS_ROWS, CLICK_ROWS, LOGIN_ROWS) + """
SELECT 'behavior_msgs' AS source, (SELECT count(*) FROM behavior_msgs) AS rows, (SELECT count(*) FROM behavior) AS valid
UNION ALL SELECT 'access_lines', (SELECT count(*) FROM access_lines), (SELECT count(*) FROM access)
UNION ALL SELECT 'ad_click_lines', (SELECT count(*) FROM ad_click_lines), (SELECT count(*) FROM clicks)
UNION ALL SELECT 'login_lines', (SELECT count(*) FROM login_lines), (SELECT count(*) FROM logins)"""
REJECTED_LINES_SUMMARY_SQL = f"SELECT source, rows, valid, rows - valid AS rejected FROM ({REJECTED_LINES_SUMMARY_SQL})"


def _report(ranking_sql: str, key: str, prefix: str, key_label: str, count_label: str, sep: str) -> str:
    return f"""
WITH r AS ({ranking_sql})
SELECT window_end,
       repeat('=', 36) || chr(10) || 'time: ' || strftime(make_timestamp(window_end * 1000), '%Y-%m-%d %H:%M:%S') || '.0'
       || chr(10) || string_agg('{prefix}' || rank || ':  {key_label}=' || {key} || '{sep}{count_label}=' || cnt, chr(10)
                               ORDER BY rank)
       || chr(10) || repeat('=', 36) || chr(10) || chr(10) AS report
FROM r GROUP BY window_end"""


LEADERBOARD_REPORT_SQL = _report(HOT_ITEMS_TOPN_SQL, "item_id", "No", "item", "views", "  ")
PAGE_LEADERBOARD_REPORT_SQL = _report(HOT_PAGES_TOPN_SQL, "url", "Top", "url", "visits", " ")

# Query name -> the SQL that states its result.
ITEM_BEHAVIOR_FUNNEL_SQL = f"""
WITH {BEHAVIOR_ROWS}
SELECT item_id, CAST(to_timestamp(86400 * floor(secs / 86400)) AS DATE) AS day,
       count(*) FILTER (behavior = 'pv') AS pv, count(*) FILTER (behavior = 'cart') AS cart,
       count(*) FILTER (behavior = 'fav') AS fav, count(*) FILTER (behavior = 'buy') AS buy,
       count(*) FILTER (behavior = 'buy') / nullif(count(*) FILTER (behavior = 'pv'), 0) AS conversion
FROM behavior WHERE behavior IN ('pv', 'cart', 'fav', 'buy') GROUP BY 1, 2"""

PAGE_UNIQUE_HOSTS_BY_HOUR_SQL = f"""
WITH {ACCESS_ROWS}
SELECT CAST((floor(secs / 3600) + 1) * 3600000 AS BIGINT) AS window_end, url, count(DISTINCT ip) AS hosts
FROM access GROUP BY 1, 2"""

VISITOR_RETENTION_SQL = f"""
WITH {BEHAVIOR_ROWS},
days AS (SELECT DISTINCT user_id, CAST(to_timestamp(86400 * floor(secs / 86400)) AS DATE) AS day FROM pv),
seen AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM days)
SELECT first_day, day, count(*) AS visitors,
       count(*) / max(count(*)) FILTER (day = first_day) OVER (PARTITION BY first_day) AS share
FROM seen GROUP BY 1, 2"""

USER_SESSIONS_SQL = f"""
WITH {BEHAVIOR_ROWS},
gaps AS (SELECT *, secs - lag(secs) OVER (PARTITION BY user_id ORDER BY secs, seq) AS idle FROM behavior),
visits AS (SELECT *, count(*) FILTER (idle IS NULL OR idle > 1800) OVER (PARTITION BY user_id ORDER BY secs, seq) AS visit FROM gaps)
SELECT user_id, to_timestamp(min(secs)) AS session_start, to_timestamp(max(secs)) AS session_end, count(*) AS events,
       count(DISTINCT item_id) AS items, count(*) FILTER (behavior = 'buy') AS buys
FROM visits GROUP BY user_id, visit"""

BUY_ATTRIBUTION_SQL = f"""
WITH {BEHAVIOR_ROWS},
seen AS (SELECT *, last_value(CASE WHEN behavior = 'pv' THEN {{'seq': seq, 'secs': secs}} END IGNORE NULLS) OVER (
  PARTITION BY user_id, item_id ORDER BY secs, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS view FROM behavior)
SELECT seq, user_id, item_id, view.seq AS view_seq, secs - view.secs AS seconds FROM seen WHERE behavior = 'buy'"""

LOGIN_TAKEOVER_ALERTS_SQL = f"""
WITH {LOGIN_ROWS},
runs AS (SELECT *, coalesce(max(CASE WHEN NOT fail THEN pos END) OVER (
  PARTITION BY user_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS broken FROM ev)
SELECT r.seq, r.user_id, r.ip, r.pos - r.broken - 1 AS fails, f.secs AS first_fail_time, r.secs AS success_time
FROM runs r JOIN ev f ON f.user_id = r.user_id AND f.pos = r.broken + 1
WHERE r.success AND r.pos - r.broken - 1 >= 2"""

ORACLE_SQL = {
    "user_sessions": USER_SESSIONS_SQL,
    "buy_attribution": BUY_ATTRIBUTION_SQL,
    "login_takeover_alerts": LOGIN_TAKEOVER_ALERTS_SQL,
    "windowed_count": WINDOWED_COUNT_SQL,
    "hot_items_topn": HOT_ITEMS_TOPN_SQL,
    "hot_categories_topn": HOT_CATEGORIES_TOPN_SQL,
    "page_window_counts": PAGE_WINDOW_COUNTS_SQL,
    "hot_pages_topn": HOT_PAGES_TOPN_SQL,
    "hourly_page_views": HOURLY_PAGE_VIEWS_SQL,
    "item_behavior_funnel": ITEM_BEHAVIOR_FUNNEL_SQL,
    "page_unique_hosts_by_hour": PAGE_UNIQUE_HOSTS_BY_HOUR_SQL,
    "visitor_retention": VISITOR_RETENTION_SQL,
    "behavior_mix_by_hour": BEHAVIOR_MIX_BY_HOUR_SQL,
    "hourly_uv_exact": HOURLY_UV_EXACT_SQL,
    "bloom_distinct_count": BLOOM_DISTINCT_COUNT_SQL,
    "bloom_offsets": BLOOM_OFFSETS_SQL,
    "bloom_collision_report": BLOOM_COLLISION_REPORT_SQL,
    "running_distinct_count": RUNNING_DISTINCT_COUNT_SQL,
    "hourly_uv_bloom": HOURLY_UV_BLOOM_SQL,
    "window_count_upsert": WINDOW_COUNT_UPSERT_SQL,
    "daily_click_cap": DAILY_CLICK_CAP_SQL,
    "ad_blacklist_warnings": AD_BLACKLIST_WARNINGS_SQL,
    "ad_clicks_by_province": AD_CLICKS_BY_PROVINCE_SQL,
    "click_cap_daily_summary": CLICK_CAP_DAILY_SUMMARY_SQL,
    "province_daily_clicks": PROVINCE_DAILY_CLICKS_SQL,
    "out_of_order_clicks": OUT_OF_ORDER_CLICKS_SQL,
    "keyed_running_sum": KEYED_RUNNING_SUM_SQL,
    "login_fail_alerts": LOGIN_FAIL_ALERTS_SQL,
    "sequence_within": SEQUENCE_WITHIN_SQL,
    "login_fail_full_pattern": LOGIN_FAIL_FULL_PATTERN_SQL,
    "sequence_followed_by": SEQUENCE_FOLLOWED_BY_SQL,
    "sequence_not_next": SEQUENCE_NOT_NEXT_SQL,
    "sequence_consecutive": SEQUENCE_CONSECUTIVE_SQL,
    "sequence_times": SEQUENCE_TIMES_SQL,
    "bounded_watermark": BOUNDED_WATERMARK_SQL,
    "allowed_lateness": ALLOWED_LATENESS_SQL,
    "late_logins": LATE_LOGINS_SQL,
    "disorder_profile": DISORDER_PROFILE_SQL,
    "ingest_user_behavior": INGEST_USER_BEHAVIOR_SQL,
    "ingest_access_log": INGEST_ACCESS_LOG_SQL,
    "ingest_ad_clicks": INGEST_AD_CLICKS_SQL,
    "ingest_logins": INGEST_LOGINS_SQL,
    "rejected_lines_summary": REJECTED_LINES_SUMMARY_SQL,
    "leaderboard_report": LEADERBOARD_REPORT_SQL,
    "page_leaderboard_report": PAGE_LEADERBOARD_REPORT_SQL,
}
