"""Reference SQL (DuckDB) for the after-sales reports and the reports that date their lookups, used to test them."""

from shoplake.plans.change_sql import CHANGES_PRELUDE, ORDER_WIDE_PRELUDE
from shoplake.plans.log_sql import VALID_LOGS_PRELUDE
from shoplake.plans.mixed_sql import LOGS_AND_ORDERS_PRELUDE

BOTH = "FROM (SELECT seq, landed_at, line FROM db_changes UNION ALL SELECT seq, landed_at, line FROM after_sales_changes)"


def _both_topics(prelude: str) -> str:
    return prelude.replace("FROM db_changes", BOTH)


REFUNDS_PRELUDE = _both_topics(CHANGES_PRELUDE) + r"""
, once AS (SELECT min(seq) AS seq, any_value(j) AS j, any_value(op) AS op, any_value(tbl) AS tbl FROM valid GROUP BY line)
, rc AS (SELECT seq, op, TRY_CAST(json_extract_string(j, '$.data.id') AS BIGINT) AS id, e.key AS k, json_extract_string(e.value, '$') AS v
         FROM once, json_each(j, '$.data') e WHERE tbl = 'order_refund_info')
, rl AS (SELECT id, k, arg_max(struct_pack(v := v), seq).v AS v FROM rc WHERE id IS NOT NULL GROUP BY id, k)
, gone AS (SELECT id FROM rc GROUP BY id HAVING arg_max(op, seq) = 'delete')
, refunds AS (SELECT id, TRY_CAST(max(v) FILTER (k = 'order_id') AS BIGINT) AS order_id, TRY_CAST(max(v) FILTER (k = 'sku_id') AS BIGINT) AS sku_id,
                TRY_CAST(max(v) FILTER (k = 'refund_amount') AS DECIMAL(16,2)) AS amount, max(v) FILTER (k = 'refund_status') AS status
              FROM rl WHERE id NOT IN (SELECT id FROM gone WHERE id IS NOT NULL) GROUP BY id)
"""

ORDER_LIFECYCLE_SQL = REFUNDS_PRELUDE + r"""
, orders AS (
  SELECT DISTINCT ON (order_id) TRY_CAST(json_extract_string(j, '$.data.id') AS BIGINT) AS order_id,
    TRY_CAST(json_extract_string(j, '$.data.user_id') AS BIGINT) AS user_id,
    TRY_CAST(json_extract_string(j, '$.data.province_id') AS BIGINT) AS province_id,
    TRY_CAST(json_extract_string(j, '$.data.total_amount') AS DECIMAL(16,2)) AS total_amount
  FROM valid WHERE tbl = 'order_info' AND op = 'insert' AND order_id IS NOT NULL ORDER BY order_id, seq)
, log AS (
  SELECT TRY_CAST(json_extract_string(j, '$.data.order_id') AS BIGINT) AS order_id, json_extract_string(j, '$.data.order_status') AS code,
    json_extract_string(j, '$.data.operate_time') AS t
  FROM valid WHERE tbl = 'order_status_log' AND op = 'insert' AND try_strptime(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
, step AS (SELECT order_id, code, min(t) AS t FROM log WHERE code IN ('1001', '1002', '1003', '1004', '1005') GROUP BY 1, 2)
SELECT o.*,
  (SELECT t FROM step s WHERE s.order_id = o.order_id AND code = '1001') AS created_at,
  (SELECT t FROM step s WHERE s.order_id = o.order_id AND code = '1002') AS paid_at,
  (SELECT t FROM step s WHERE s.order_id = o.order_id AND code = '1003') AS cancelled_at,
  (SELECT t FROM step s WHERE s.order_id = o.order_id AND code = '1004') AS shipped_at,
  (SELECT t FROM step s WHERE s.order_id = o.order_id AND code = '1005') AS received_at,
  (SELECT arg_max(code, t || code) FROM step s WHERE s.order_id = o.order_id) AS status,
  (SELECT count(*) FROM refunds r WHERE r.order_id = o.order_id) AS refunds,
  coalesce((SELECT sum(amount) FROM refunds r WHERE r.order_id = o.order_id AND r.status = '0702'), 0) AS refunded_amount
FROM orders o
"""

REFUND_RATE_BY_SKU_SQL = REFUNDS_PRELUDE + r"""
, lines AS (
  SELECT DISTINCT ON (id) TRY_CAST(json_extract_string(j, '$.data.id') AS BIGINT) AS id,
    TRY_CAST(json_extract_string(j, '$.data.order_id') AS BIGINT) AS order_id,
    TRY_CAST(json_extract_string(j, '$.data.sku_id') AS BIGINT) AS sku_id,
    try_strptime(json_extract_string(j, '$.data.create_time'), '%Y-%m-%d %H:%M:%S') AS t
  FROM valid WHERE tbl = 'order_detail' AND op = 'insert' AND id IS NOT NULL ORDER BY id, seq)
, marked AS (
  SELECT CAST(date_trunc('week', t) AS DATE) AS week_start, sku_id,
    EXISTS (SELECT 1 FROM refunds r WHERE r.status = '0702' AND r.order_id = l.order_id AND r.sku_id = l.sku_id) AS back
  FROM lines l WHERE sku_id IS NOT NULL AND t IS NOT NULL)
SELECT week_start, sku_id, count(*) AS order_lines, count(*) FILTER (back) AS refunded_lines,
  count(*) FILTER (back) / count(*) AS refund_rate FROM marked GROUP BY 1, 2
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = CHANGES_PRELUDE + r"""
, b AS (SELECT DISTINCT TRY_CAST(json_extract_string(j, '$.data.order_id') AS BIGINT) AS o, TRY_CAST(json_extract_string(j, '$.data.sku_id') AS BIGINT) AS s
        FROM valid WHERE tbl = 'order_detail' AND op = 'insert' AND o IS NOT NULL AND s IS NOT NULL)
, sold AS (SELECT s, count(*) AS n FROM b GROUP BY s)
, pairs AS (SELECT x.s AS sku_a, y.s AS sku_b, count(*) AS orders_both FROM b x JOIN b y ON x.o = y.o AND x.s < y.s GROUP BY 1, 2)
, total AS (SELECT count(DISTINCT o) AS n FROM b)
SELECT sku_a, sku_b, orders_both, a.n AS orders_a, c.n AS orders_b, orders_both / total.n AS support,
  orders_both * total.n / (a.n * c.n) AS lift
FROM pairs JOIN sold a ON a.s = sku_a JOIN sold c ON c.s = sku_b, total
"""

PRODUCT_STATS_DAILY_SQL = _both_topics(LOGS_AND_ORDERS_PRELUDE) + r"""
, ch AS (
  SELECT DISTINCT ON (tbl, id) tbl, json_extract_string(j, '$.data.id') AS id, json_extract_string(j, '$.data.sku_id') AS sku,
    json_extract_string(j, '$.data.order_id') AS order_id, TRY_CAST(json_extract_string(j, '$.data.split_total_amount') AS DECIMAL(16,2)) AS amount,
    CAST(try_strptime(json_extract_string(j, '$.data.create_time'), '%Y-%m-%d %H:%M:%S') AS DATE) AS day,
    try_strptime(json_extract_string(j, '$.data.callback_time'), '%Y-%m-%d %H:%M:%S') AS called
  FROM valid WHERE op = 'insert' AND id IS NOT NULL ORDER BY tbl, id, seq)
, paid AS (SELECT order_id, CAST(min(called) AS DATE) AS day FROM ch WHERE tbl = 'payment_info' GROUP BY order_id)
, shown AS (SELECT day, unnest(CAST(json_extract(j, '$.displays') AS JSON[])) AS e FROM l_valid WHERE has_displays AND NOT has_start)
, ev AS (
  SELECT day, json_extract_string(e, '$.item') AS sku, 'shown' AS kind, 0::DECIMAL(16,2) AS amount FROM shown
  UNION ALL SELECT day, page_item, 'view', 0 FROM l_valid WHERE page_id = 'good_detail' AND NOT has_start
  UNION ALL SELECT day, sku, tbl, amount FROM ch WHERE tbl IN ('favor_info', 'cart_info', 'comment_info', 'order_refund_info', 'order_detail')
  UNION ALL SELECT paid.day, c.sku, 'paid', c.amount FROM ch c JOIN paid USING (order_id) WHERE c.tbl = 'order_detail')
SELECT day, sku AS sku_id, count(*) FILTER (kind = 'shown') AS impressions, count(*) FILTER (kind = 'view') AS views,
  count(*) FILTER (kind = 'favor_info') AS favors, count(*) FILTER (kind = 'cart_info') AS carts,
  count(*) FILTER (kind = 'order_detail') AS order_lines, coalesce(sum(amount) FILTER (kind = 'order_detail'), 0) AS order_amount,
  coalesce(sum(amount) FILTER (kind = 'paid'), 0) AS paid_amount, count(*) FILTER (kind = 'order_refund_info') AS refunds,
  count(*) FILTER (kind = 'comment_info') AS comments
FROM ev WHERE day IS NOT NULL AND sku IS NOT NULL GROUP BY day, sku
"""

REVENUE_BY_CHANNEL_SQL = LOGS_AND_ORDERS_PRELUDE + r"""
, lines AS (SELECT DISTINCT day, detail_id, order_id, user_id, split_total_amount, create_ms FROM wd)
, used AS (SELECT l.*, v.ch FROM lines l ASOF LEFT JOIN (SELECT uid, ts, arg_max(struct_pack(ch := ch), seq).ch AS ch FROM l_valid GROUP BY uid, ts) v
           ON v.uid = CAST(l.user_id AS VARCHAR) AND v.ts <= l.create_ms)
SELECT day, ch, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers, coalesce(sum(split_total_amount), 0) AS revenue
FROM used GROUP BY day, ch
"""

SALES_BY_USER_LEVEL_AT_ORDER_SQL = ORDER_WIDE_PRELUDE + r"""
, came AS (SELECT id AS order_id, min(seq) AS seq FROM o GROUP BY id)
, lines AS (SELECT DISTINCT day, detail_id, order_id, user_id, split_total_amount FROM wd)
, held AS (SELECT pk, seq, val FROM dim_cells WHERE sink_table = 'dim_user_info' AND col = 'user_level')
, dated AS (SELECT l.*, h.val AS user_level FROM (SELECT * FROM lines JOIN came USING (order_id)) l
            ASOF LEFT JOIN held h ON h.pk = CAST(l.user_id AS VARCHAR) AND h.seq < l.seq)
SELECT day, user_level, coalesce(sum(split_total_amount), 0) AS revenue, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers
FROM dated GROUP BY day, user_level
"""

PRODUCT_FAMILY_COVER_SQL = ORDER_WIDE_PRELUDE + r"""
, f AS (SELECT pk, r FROM dimrow WHERE sink_table = 'dim_spu_info'), s AS (SELECT pk, r FROM dimrow WHERE sink_table = 'dim_sku_info')
SELECT f.pk AS spu_id, any_value(f.r['spu_name']) AS spu_name, min(s.pk) AS sku_id, arg_min(s.r['sku_name'], s.pk) AS sku_name, count(s.pk) AS matches
FROM f LEFT JOIN s ON s.r['spu_id'] = f.pk AND s.r['tm_id'] = f.r['tm_id'] AND s.r['category3_id'] = f.r['category3_id'] GROUP BY f.pk
"""

VISITOR_STATS_BY_PAGE_HOUR_SQL = VALID_LOGS_PRELUDE + r"""
, numbered AS (SELECT *, count(*) FILTER (is_entry) OVER (PARTITION BY mid ORDER BY ts, seq) AS no FROM flagged)
, s AS (SELECT mid, no, arg_min(page_id, (ts, seq)) FILTER (is_entry) AS page_id, min(ts) AS ts, bool_or(is_uv) AS uv, bool_or(is_bounce) AS uj,
          count(*) AS pv, sum(coalesce(during_time, 0)) AS dur FROM numbered WHERE no > 0 GROUP BY mid, no)
, h AS (SELECT strftime(epoch_ms(((ts + 28800000) // 3600000) * 3600000), '%Y-%m-%d %H:%M:%S') AS hour, page_id, count(*) AS sv_ct,
          count(*) FILTER (uv) AS uv_ct, count(*) FILTER (uj) AS uj_ct, CAST(sum(pv) AS BIGINT) AS pv_ct, CAST(sum(dur) AS BIGINT) AS dur_sum FROM s GROUP BY 1, 2)
SELECT *, row_number() OVER (PARTITION BY hour ORDER BY sv_ct DESC, uj_ct, page_id NULLS LAST) AS rank FROM h
"""

ORDER_SETTLEMENT_SQL = REFUNDS_PRELUDE + r"""
, ins AS (
  SELECT DISTINCT ON (tbl, id) tbl, TRY_CAST(json_extract_string(j, '$.data.id') AS BIGINT) AS id,
    TRY_CAST(json_extract_string(j, '$.data.order_id') AS BIGINT) AS order_id,
    TRY_CAST(json_extract_string(j, '$.data.total_amount') AS DECIMAL(16,2)) AS amount,
    try_strptime(json_extract_string(j, '$.data.callback_time'), '%Y-%m-%d %H:%M:%S') AS called
  FROM once WHERE op = 'insert' AND tbl IN ('order_info', 'payment_info') AND id IS NOT NULL ORDER BY tbl, id, seq)
, due AS (SELECT id AS order_id, amount AS due FROM ins WHERE tbl = 'order_info')
, pay AS (SELECT order_id, count(*) AS n, sum(amount) AS paid FROM ins WHERE tbl = 'payment_info' AND called IS NOT NULL GROUP BY order_id)
, back AS (SELECT order_id, sum(amount) AS refunded FROM refunds WHERE status = '0702' GROUP BY order_id)
, known AS (SELECT order_id FROM due UNION SELECT order_id FROM pay UNION SELECT order_id FROM back)
, t AS (SELECT order_id, due, coalesce(n, 0) AS payments, coalesce(paid, 0) AS paid, coalesce(refunded, 0) AS refunded
        FROM known LEFT JOIN due USING (order_id) LEFT JOIN pay USING (order_id) LEFT JOIN back USING (order_id) WHERE order_id IS NOT NULL)
SELECT *, CASE WHEN due IS NULL THEN 'no_due' WHEN refunded > paid THEN 'over_refunded' WHEN payments = 0 THEN 'unpaid'
               WHEN paid < due THEN 'underpaid' WHEN paid > due THEN 'overpaid' ELSE 'settled' END AS state FROM t
"""

RECOMMEND_PRODUCTS_SQL = CHANGES_PRELUDE + r"""
, buyer AS (SELECT TRY_CAST(json_extract_string(j, '$.data.id') AS BIGINT) AS o, arg_min(struct_pack(u := TRY_CAST(json_extract_string(j, '$.data.user_id') AS BIGINT)), seq).u AS u
            FROM valid WHERE tbl = 'order_info' AND op = 'insert' GROUP BY 1)
, b AS (SELECT DISTINCT u, TRY_CAST(json_extract_string(j, '$.data.sku_id') AS BIGINT) AS s
        FROM valid JOIN buyer ON o = TRY_CAST(json_extract_string(j, '$.data.order_id') AS BIGINT)
        WHERE tbl = 'order_detail' AND op = 'insert' AND u IS NOT NULL AND s IS NOT NULL)
, n AS (SELECT s, count(*) AS n FROM b GROUP BY s)
, likeness AS (SELECT x.s AS i, y.s AS j, count(*) / sqrt(any_value(a.n) * any_value(c.n)) AS l
               FROM b x JOIN b y ON x.u = y.u AND x.s <> y.s JOIN n a ON a.s = x.s JOIN n c ON c.s = y.s GROUP BY 1, 2)
, sc AS (SELECT b.u, l.i, round(sum(l.l), 6) AS score FROM b JOIN likeness l ON l.j = b.s
         WHERE NOT EXISTS (SELECT 1 FROM b h WHERE h.u = b.u AND h.s = l.i) GROUP BY 1, 2)
SELECT u AS user_id, row_number() OVER (PARTITION BY u ORDER BY score DESC, i) AS rank, i AS sku_id, score FROM sc
WHERE score > 0 QUALIFY rank <= 10
"""

SALES_BY_PLACEMENT_SQL = LOGS_AND_ORDERS_PRELUDE + r"""
, shown AS (SELECT v.uid, v.ts, v.seq, CAST(e.key AS INTEGER) AS pos, json_extract_string(e.value, '$.item') AS item,
              json_extract_string(e.value, '$.display_type') AS display_type, json_extract_string(e.value, '$.pos_id') AS pos_id
            FROM l_valid v, json_each(v.j, '$.displays') e WHERE v.has_displays AND NOT v.has_start)
, lines AS (SELECT DISTINCT detail_id, order_id, user_id, sku_id, split_total_amount, create_ms FROM wd)
, last AS (SELECT uid, item, ts, arg_max(struct_pack(d := display_type, p := pos_id), (seq, pos)) AS place FROM shown GROUP BY 1, 2, 3)
, credited AS (SELECT l.*, s.place.d AS display_type, s.place.p AS pos_id FROM lines l ASOF LEFT JOIN last s
               ON s.uid = CAST(l.user_id AS VARCHAR) AND s.item = CAST(l.sku_id AS VARCHAR) AND s.ts <= l.create_ms)
, ev AS (SELECT display_type, pos_id, 1 AS shown, NULL AS detail_id, NULL AS order_id, NULL AS amount FROM shown
         UNION ALL SELECT display_type, pos_id, 0, detail_id, order_id, split_total_amount FROM credited)
SELECT display_type, pos_id, CAST(sum(shown) AS BIGINT) AS displays, count(detail_id) AS order_lines,
  count(DISTINCT order_id) AS orders, coalesce(sum(amount), 0) AS revenue FROM ev GROUP BY 1, 2
"""

PEAK_DEVICES_ONLINE_SQL = VALID_LOGS_PRELUDE + r"""
, v AS (SELECT DISTINCT mid, ts, ts + greatest(coalesce(during_time, 0), 0) AS til, (ts + 28800000) // 3600000 AS h FROM valid WHERE has_page AND NOT has_start)
, hours AS (SELECT DISTINCT h, h * 3600000 - 28800000 AS t0 FROM v)
, moments AS (SELECT h, ts AS t FROM v UNION SELECT h, t0 FROM hours)
, n AS (SELECT m.h, m.t, count(DISTINCT v.mid) AS n FROM moments m LEFT JOIN v ON v.ts <= m.t AND v.til >= m.t GROUP BY 1, 2)
, top AS (SELECT DISTINCT ON (h) h, n AS peak_devices, t AS peak_ts FROM n ORDER BY h, n DESC, t)
, seen AS (SELECT hours.h, count(DISTINCT v.mid) AS devices FROM hours JOIN v ON v.ts < t0 + 3600000 AND v.til >= t0 GROUP BY 1)
SELECT strftime(epoch_ms(h * 3600000), '%Y-%m-%d %H:%M:%S') AS hour, devices, peak_devices, peak_ts FROM top JOIN seen USING (h)
"""

CHANGE_FIELD_PROFILE_SQL = CHANGES_PRELUDE + r"""
, c AS (SELECT v.tbl AS source_table, v.op, e.key AS field, v.seq, json_extract_string(e.value, '$') AS val,
          CASE json_type(e.value) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
            WHEN 'NULL' THEN NULL ELSE 'number' END AS kind
        FROM valid v, json_each(v.j, '$.data') e)
, p AS (SELECT source_table, op, field, count(*) AS changes, count(*) FILTER (kind IS NULL) AS nulls, count(DISTINCT val) AS distinct_values,
          coalesce(list_sort(list_distinct(list(kind))), []) AS types, min(seq) AS first_seq, max(seq) AS last_seq FROM c GROUP BY 1, 2, 3)
, listed AS (SELECT DISTINCT source_table, operate_type AS op, unnest(cols) AS field FROM rules)
, f AS (SELECT source_table, op, field, coalesce(changes, 0) AS changes, coalesce(nulls, 0) AS nulls, coalesce(distinct_values, 0) AS distinct_values,
          coalesce(types, []) AS types, first_seq, last_seq FROM p FULL JOIN listed USING (source_table, op, field))
SELECT f.*, CASE WHEN len(r.cols) = 0 OR list_contains(r.cols, f.field) THEN r.sink_table END AS sink_table
FROM f LEFT JOIN rules r ON r.source_table = f.source_table AND r.operate_type = f.op
"""

AFTER_SALES_ORACLES = {
    "order_settlement": ORDER_SETTLEMENT_SQL,
    "recommend_products": RECOMMEND_PRODUCTS_SQL,
    "sales_by_placement": SALES_BY_PLACEMENT_SQL,
    "peak_devices_online": PEAK_DEVICES_ONLINE_SQL,
    "change_field_profile": CHANGE_FIELD_PROFILE_SQL,
    "order_lifecycle": ORDER_LIFECYCLE_SQL,
    "refund_rate_by_sku": REFUND_RATE_BY_SKU_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "product_stats_daily": PRODUCT_STATS_DAILY_SQL,
    "revenue_by_channel": REVENUE_BY_CHANNEL_SQL,
    "sales_by_user_level_at_order": SALES_BY_USER_LEVEL_AT_ORDER_SQL,
    "product_family_cover": PRODUCT_FAMILY_COVER_SQL,
    "visitor_stats_by_page_hour": VISITOR_STATS_BY_PAGE_HOUR_SQL,
}
