"""Reference SQL (DuckDB) for the log jobs, used to test them on small tables.

Each constant is a complete query over a view named ``log_lines``; they share
one prelude that parses and validates the log lines with DuckDB's own JSON
functions, independently of the Spark code.
"""

VALID_LOGS_PRELUDE = r"""
WITH src AS (
  SELECT seq, landed_at, line, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM log_lines
), doc AS (
  SELECT seq, landed_at, line, CASE WHEN t LIKE '{%' AND json_valid(t) THEN t::JSON END AS j FROM src
), typed AS (
  SELECT seq, landed_at, line, j,
    json_type(j, '$.common') AS common_t,
    CASE WHEN json_type(j, '$.common.mid') = 'VARCHAR' THEN json_extract_string(j, '$.common.mid') END AS mid,
    CASE WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.ts')::BIGINT END AS ts,
    coalesce(json_type(j, '$.start') = 'OBJECT' AND len(json_keys(j, '$.start')) > 0, false) AS has_start,
    coalesce(json_type(j, '$.page') = 'OBJECT', false) AS has_page,
    coalesce(json_type(j, '$.displays') = 'ARRAY' AND json_array_length(j, '$.displays') > 0, false) AS has_displays,
    json_extract_string(j, '$.common.is_new') AS raw_is_new,
    json_extract_string(j, '$.common.vc') AS vc,
    json_extract_string(j, '$.common.ch') AS ch,
    json_extract_string(j, '$.common.ar') AS ar,
    CASE WHEN json_type(j, '$.common.uid') = 'VARCHAR' THEN json_extract_string(j, '$.common.uid') END AS uid,
    json_extract_string(j, '$.page.page_id') AS page_id,
    json_extract_string(j, '$.page.last_page_id') AS last_page_id,
    json_extract_string(j, '$.page.item') AS page_item,
    CASE WHEN json_type(j, '$.page.during_time') IN ('BIGINT', 'UBIGINT')
         THEN json_extract(j, '$.page.during_time')::BIGINT END AS during_time
  FROM doc
), checked AS (
  SELECT *, CASE
      WHEN j IS NULL THEN 'not_json'
      WHEN common_t IS DISTINCT FROM 'OBJECT' THEN 'no_common'
      WHEN coalesce(mid, '') = '' THEN 'no_mid'
      WHEN ts IS NULL THEN 'no_ts'
      WHEN NOT (has_start OR has_page) THEN 'no_body' END AS reason
  FROM typed
), valid AS (
  SELECT *, DATE '1970-01-01' + CAST((ts + 28800000) // 86400000 AS INTEGER) AS day
  FROM checked WHERE reason IS NULL OR reason = 'no_body'
), firsts AS (
  SELECT mid, min(day) AS first_new_day FROM valid WHERE raw_is_new = '1' GROUP BY mid
), repaired AS (
  SELECT v.*, CASE WHEN v.raw_is_new = '1' AND v.day <> f.first_new_day THEN '0' ELSE v.raw_is_new END AS is_new
  FROM valid v LEFT JOIN firsts f USING (mid)
), pages AS (
  SELECT *, coalesce(last_page_id, '') = '' AS is_entry
  FROM repaired WHERE has_page AND NOT has_start AND NOT has_displays
), flagged AS (
  SELECT *, is_entry AND coalesce(lead(ts) OVER (PARTITION BY mid ORDER BY ts, seq) - ts >= 10000, true) AS is_bounce,
         is_entry AND row_number() OVER (PARTITION BY mid, day, is_entry ORDER BY ts, seq) = 1 AS is_uv
  FROM pages
)
"""

REJECTED_LOGS_SQL = VALID_LOGS_PRELUDE + "SELECT seq, reason, line FROM checked WHERE reason IS NOT NULL"

# The split takes only logs with a launch or a page.
SPLIT_APP_LOGS_SQL = VALID_LOGS_PRELUDE.replace(" OR reason = 'no_body'", "") + r"""
, elems AS (
  SELECT r.*, e.key AS idx, e.value AS elem
  FROM repaired r, json_each(r.j, '$.displays') e
  WHERE NOT r.has_start AND r.has_displays
)
SELECT seq, 0 AS pos, 'start' AS kind, mid, ts, is_new, vc, ch, ar, page_id, last_page_id, during_time,
       NULL AS item, NULL AS display_type FROM repaired WHERE has_start
UNION ALL
SELECT seq, CAST(idx AS INTEGER) + 1, 'display', mid, ts, is_new, vc, ch, ar, page_id, last_page_id, during_time,
       json_extract_string(elem, '$.item'), json_extract_string(elem, '$.display_type') FROM elems
UNION ALL
SELECT seq, 0, 'page', mid, ts, is_new, vc, ch, ar, page_id, last_page_id, during_time, NULL, NULL
FROM repaired WHERE NOT has_start AND NOT has_displays
"""

DAILY_UNIQUE_VISITS_SQL = VALID_LOGS_PRELUDE + r"""
SELECT mid, day AS visit_date, seq, ts, page_id, is_new, vc, ch, ar FROM flagged WHERE is_uv
"""

DETECT_BOUNCES_SQL = VALID_LOGS_PRELUDE + r"""
SELECT seq, mid, ts, page_id, is_new, vc, ch, ar FROM flagged WHERE is_bounce
"""


def _visitor_stats(window_start: str, window_end: str) -> str:
    return VALID_LOGS_PRELUDE + f"""
, w AS (SELECT *, {window_start} AS ws, {window_end} AS we FROM flagged)
SELECT strftime(epoch_ms(ws + 28800000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(epoch_ms(we + 28800000), '%Y-%m-%d %H:%M:%S') AS edt,
       vc, ch, ar, is_new,
       sum(CASE WHEN is_uv THEN 1 ELSE 0 END)::BIGINT AS uv_ct,
       count(*)::BIGINT AS pv_ct,
       sum(CASE WHEN is_entry THEN 1 ELSE 0 END)::BIGINT AS sv_ct,
       sum(CASE WHEN is_bounce THEN 1 ELSE 0 END)::BIGINT AS uj_ct,
       sum(coalesce(during_time, 0))::BIGINT AS dur_sum,
       min(ts) AS ts
FROM w GROUP BY ws, we, vc, ch, ar, is_new
"""


VISITOR_STATS_SQL = _visitor_stats("(ts // 10000) * 10000", "(ts // 10000) * 10000 + 10000")
VISITOR_STATS_DAILY_SQL = _visitor_stats("((ts + 28800000) // 86400000) * 86400000 - 28800000",
                                         "((ts + 28800000) // 86400000) * 86400000 - 28800000 + 86400000")

SESSION_SUMMARY_SQL = VALID_LOGS_PRELUDE + r"""
, numbered AS (
  SELECT *, sum(CASE WHEN is_entry THEN 1 ELSE 0 END) OVER (PARTITION BY mid ORDER BY ts, seq
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM pages
)
SELECT arg_min(seq, (ts, seq)) AS entry_seq, mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS pages,
       sum(coalesce(during_time, 0))::BIGINT AS dur_sum,
       arg_min(page_id, (ts, seq)) AS landing_page, arg_max(page_id, (ts, seq)) AS exit_page
FROM numbered WHERE session_no > 0 GROUP BY mid, session_no
"""

ENTRY_PAGE_BOUNCE_RATE_SQL = VALID_LOGS_PRELUDE + r"""
SELECT day, page_id, count(*) AS entries, sum(CASE WHEN is_bounce THEN 1 ELSE 0 END)::BIGINT AS bounces,
       sum(CASE WHEN is_bounce THEN 1 ELSE 0 END) / count(*) AS bounce_rate
FROM flagged WHERE is_entry GROUP BY day, page_id
"""

DAILY_ACTIVE_DEVICES_SQL = VALID_LOGS_PRELUDE + r"""
SELECT day, vc, ch, count(DISTINCT mid) AS devices, count(*) AS logs FROM valid GROUP BY day, vc, ch
"""

NEW_DEVICES_DAILY_SQL = VALID_LOGS_PRELUDE + r"""
SELECT day, count(DISTINCT CASE WHEN raw_is_new = '1' THEN mid END) AS claimed,
       count(DISTINCT CASE WHEN is_new = '1' THEN mid END) AS repaired, count(DISTINCT mid) AS active
FROM repaired GROUP BY day
"""

HOURLY_PAGE_VIEWS_SQL = VALID_LOGS_PRELUDE + r"""
SELECT strftime(epoch_ms(((ts + 28800000) // 3600000) * 3600000), '%Y-%m-%d %H:%M:%S') AS hour, page_id,
       count(*) AS pv, count(DISTINCT mid) AS devices, sum(coalesce(during_time, 0))::BIGINT AS dur_sum
FROM pages GROUP BY 1, page_id
"""

PAGE_TRANSITIONS_SQL = VALID_LOGS_PRELUDE + r"""
SELECT day, last_page_id AS from_page, page_id AS to_page, count(*) AS moves, count(DISTINCT mid) AS devices
FROM pages WHERE coalesce(last_page_id, '') <> '' GROUP BY day, last_page_id, page_id
"""

DISPLAY_IMPRESSIONS_SQL = VALID_LOGS_PRELUDE + r"""
, elems AS (
  SELECT v.day, v.mid, json_extract_string(e.value, '$.item') AS item,
         json_extract_string(e.value, '$.display_type') AS display_type
  FROM valid v, json_each(v.j, '$.displays') e WHERE NOT v.has_start AND v.has_displays
)
SELECT day, item, display_type, count(*) AS impressions, count(DISTINCT mid) AS devices
FROM elems GROUP BY day, item, display_type
"""

APP_START_STATS_SQL = VALID_LOGS_PRELUDE + r"""
, s AS (
  SELECT vc, mid, json_extract_string(j, '$.start.entry') AS entry,
         CASE WHEN json_type(j, '$.start.loading_time') IN ('BIGINT', 'UBIGINT')
              THEN json_extract(j, '$.start.loading_time')::BIGINT END AS loading
  FROM valid WHERE has_start
)
SELECT vc, entry, count(*) AS starts, count(DISTINCT mid) AS devices, avg(loading) AS avg_loading_ms,
       max(loading) AS max_loading_ms FROM s GROUP BY vc, entry
"""

ERROR_SUMMARY_SQL = VALID_LOGS_PRELUDE + r"""
, e AS (
  SELECT day, vc, mid,
         CASE WHEN json_type(j, '$.err.error_code') IN ('BIGINT', 'UBIGINT')
              THEN json_extract(j, '$.err.error_code')::BIGINT END AS error_code,
         json_extract_string(j, '$.err.msg') AS msg
  FROM valid WHERE json_type(j, '$.err') = 'OBJECT'
)
SELECT day, error_code, vc, count(*) AS errors, count(DISTINCT mid) AS devices,
       max(length(msg))::INTEGER AS max_msg_chars FROM e GROUP BY day, error_code, vc
"""

ARRIVAL_LAG_REPORT_SQL = VALID_LOGS_PRELUDE + r"""
, l AS (SELECT *, epoch_ms(landed_at) - ts AS lag_ms FROM valid)
SELECT strftime(epoch_ms(((ts + 28800000) // 3600000) * 3600000), '%Y-%m-%d %H:%M:%S') AS hour,
       count(*) AS logs, max(lag_ms) AS max_lag_ms,
       count(*) FILTER (WHERE lag_ms > 2000) AS over_2s, count(*) FILTER (WHERE lag_ms > 60000) AS over_1min,
       count(*) FILTER (WHERE lag_ms < 0) AS negative
FROM l GROUP BY 1
"""

LATE_LOG_ROWS_SQL = VALID_LOGS_PRELUDE + r"""
, m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM valid)
SELECT seq, mid, ts, prior - ts AS lag_ms, epoch_ms(landed_at) - ts AS landed_lag_ms
FROM m WHERE ts < prior - 2000
"""

DEVICE_ACTIVITY_OUTLIERS_SQL = VALID_LOGS_PRELUDE + r"""
, pm AS (SELECT mid, ts // 60000 AS minute, count(*) AS n FROM valid GROUP BY mid, minute)
, pd AS (SELECT mid, max(n) AS max_per_minute, count(*) FILTER (WHERE n >= 30) AS busy_minutes,
                sum(n)::BIGINT AS total_logs FROM pm GROUP BY mid)
SELECT mid, max_per_minute, busy_minutes, total_logs, total_logs / (SELECT count(*) FROM valid) AS share
FROM pd WHERE max_per_minute >= 30
"""

REDELIVERED_MESSAGES_SQL = r"""
WITH t AS (
  SELECT 'log' AS topic, seq, landed_at, line FROM log_lines
  UNION ALL SELECT 'change', seq, landed_at, line FROM db_changes
)
SELECT topic, min(seq) AS first_seq, count(DISTINCT seq) AS deliveries,
       epoch_ms(max(landed_at)) - epoch_ms(min(landed_at)) AS spread_ms, line
FROM t GROUP BY topic, line HAVING count(DISTINCT seq) >= 2
"""

DISPLAY_CLICK_THROUGH_SQL = VALID_LOGS_PRELUDE + r"""
, elems AS (
  SELECT v.day, v.mid, v.ts, json_extract_string(e.value, '$.item') AS item
  FROM valid v, json_each(v.j, '$.displays') e WHERE NOT v.has_start AND v.has_displays
), clicks AS (
  SELECT mid, ts, page_item AS item FROM valid WHERE page_id = 'good_detail' AND page_item IS NOT NULL
), marked AS (
  SELECT e.day, e.item, EXISTS (SELECT 1 FROM clicks c WHERE c.mid = e.mid AND c.item = e.item
                                AND c.ts > e.ts AND c.ts <= e.ts + 600000) AS hit
  FROM elems e
)
SELECT day, item, count(*) AS impressions, count(*) FILTER (WHERE hit) AS clicked,
       count(*) FILTER (WHERE hit) / count(*) AS ctr FROM marked GROUP BY day, item
"""

CONVERSION_FUNNEL_DAILY_SQL = VALID_LOGS_PRELUDE + r"""
, s1 AS (SELECT mid, day, min((ts, seq)) AS p FROM pages WHERE page_id = 'home' GROUP BY mid, day)
, s2 AS (SELECT g.mid, g.day, min((g.ts, g.seq)) AS p FROM pages g JOIN s1 USING (mid, day)
         WHERE g.page_id = 'good_detail' AND (g.ts, g.seq) > s1.p GROUP BY g.mid, g.day)
, s3 AS (SELECT g.mid, g.day, min((g.ts, g.seq)) AS p FROM pages g JOIN s2 USING (mid, day)
         WHERE g.page_id = 'cart' AND (g.ts, g.seq) > s2.p GROUP BY g.mid, g.day)
, s4 AS (SELECT g.mid, g.day, min((g.ts, g.seq)) AS p FROM pages g JOIN s3 USING (mid, day)
         WHERE g.page_id = 'trade' AND (g.ts, g.seq) > s3.p GROUP BY g.mid, g.day)
, s5 AS (SELECT g.mid, g.day, min((g.ts, g.seq)) AS p FROM pages g JOIN s4 USING (mid, day)
         WHERE g.page_id = 'payment' AND (g.ts, g.seq) > s4.p GROUP BY g.mid, g.day)
, days AS (SELECT DISTINCT day FROM pages)
, steps AS (SELECT * FROM (VALUES (1, 'home'), (2, 'good_detail'), (3, 'cart'), (4, 'trade'), (5, 'payment')) v(step, page_id))
, hits AS (SELECT day, 1 AS step, count(*) AS n FROM s1 GROUP BY day UNION ALL
           SELECT day, 2, count(*) FROM s2 GROUP BY day UNION ALL
           SELECT day, 3, count(*) FROM s3 GROUP BY day UNION ALL
           SELECT day, 4, count(*) FROM s4 GROUP BY day UNION ALL
           SELECT day, 5, count(*) FROM s5 GROUP BY day)
SELECT d.day, s.step, s.page_id, coalesce(h.n, 0)::BIGINT AS devices
FROM days d CROSS JOIN steps s LEFT JOIN hits h ON h.day = d.day AND h.step = s.step
"""

LOG_ORACLES = {
    "rejected_logs": REJECTED_LOGS_SQL,
    "split_app_logs": SPLIT_APP_LOGS_SQL,
    "daily_unique_visits": DAILY_UNIQUE_VISITS_SQL,
    "detect_bounces": DETECT_BOUNCES_SQL,
    "visitor_stats": VISITOR_STATS_SQL,
    "visitor_stats_daily": VISITOR_STATS_DAILY_SQL,
    "session_summary": SESSION_SUMMARY_SQL,
    "entry_page_bounce_rate": ENTRY_PAGE_BOUNCE_RATE_SQL,
    "daily_active_devices": DAILY_ACTIVE_DEVICES_SQL,
    "new_devices_daily": NEW_DEVICES_DAILY_SQL,
    "hourly_page_views": HOURLY_PAGE_VIEWS_SQL,
    "page_transitions": PAGE_TRANSITIONS_SQL,
    "display_impressions": DISPLAY_IMPRESSIONS_SQL,
    "app_start_stats": APP_START_STATS_SQL,
    "error_summary": ERROR_SUMMARY_SQL,
    "arrival_lag_report": ARRIVAL_LAG_REPORT_SQL,
    "late_log_rows": LATE_LOG_ROWS_SQL,
    "device_activity_outliers": DEVICE_ACTIVITY_OUTLIERS_SQL,
    "redelivered_messages": REDELIVERED_MESSAGES_SQL,
    "display_click_through": DISPLAY_CLICK_THROUGH_SQL,
    "conversion_funnel_daily": CONVERSION_FUNNEL_DAILY_SQL,
}

DEVICE_RETENTION_SQL = VALID_LOGS_PRELUDE + r"""
, cohorts AS (SELECT mid, first_new_day AS cohort_day FROM firsts)
, sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM cohorts GROUP BY cohort_day)
, grid AS (SELECT s.cohort_day, n.day_n, s.cohort_size FROM sizes s, range(0, 7) n(day_n)
           WHERE s.cohort_day + CAST(n.day_n AS INTEGER) <= DATE '2026-03-08')
, act AS (SELECT DISTINCT mid, day FROM valid)
, back AS (SELECT c.cohort_day, CAST(a.day - c.cohort_day AS BIGINT) AS day_n, count(*) AS retained
           FROM act a JOIN cohorts c USING (mid) GROUP BY 1, 2)
SELECT g.cohort_day, CAST(g.day_n AS INTEGER) AS day_n, g.cohort_size, coalesce(b.retained, 0) AS retained
FROM grid g LEFT JOIN back b ON b.cohort_day = g.cohort_day AND b.day_n = g.day_n
"""

LOG_ORACLES["device_retention"] = DEVICE_RETENTION_SQL

TOP_DISPLAYED_ITEMS_SQL = VALID_LOGS_PRELUDE + r"""
, elems AS (
  SELECT json_extract_string(e.value, '$.item') AS item
  FROM valid v, json_each(v.j, '$.displays') e WHERE NOT v.has_start AND v.has_displays
)
SELECT item, count(*) AS impressions FROM elems WHERE item IS NOT NULL
GROUP BY item ORDER BY impressions DESC, item LIMIT 20
"""

LOG_ORACLES["approx_top_displayed_items"] = TOP_DISPLAYED_ITEMS_SQL
