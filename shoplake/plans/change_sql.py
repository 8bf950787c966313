"""Reference SQL (DuckDB) for the change and order jobs, used to test them.

Each constant is a complete query over views ``db_changes`` and
``routing_rules``, sharing a prelude that validates, deduplicates and routes
change envelopes with DuckDB's JSON functions.
"""

CHANGES_PRELUDE = r"""
WITH src AS (
  SELECT DISTINCT seq, landed_at, line FROM db_changes
), doc AS (
  SELECT seq, line, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM src
), parsed AS (
  SELECT seq, line, CASE WHEN t LIKE '{%' AND json_valid(t) THEN t::JSON END AS j FROM doc
), typed AS (
  SELECT seq, line, j,
    CASE WHEN json_type(j, '$.table') = 'VARCHAR' THEN json_extract_string(j, '$.table') END AS tbl,
    json_type(j, '$.data') = 'OBJECT' AND len(json_keys(j, '$.data')) > 0 AS has_data,
    json_extract_string(j, '$.type') AS typ,
    json_extract_string(j, '$.database') AS db,
    CASE WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.ts')::BIGINT END AS ts_sec
  FROM parsed
), checked AS (
  SELECT *, CASE WHEN j IS NULL THEN 'not_json' WHEN coalesce(tbl, '') = '' THEN 'no_table'
                 WHEN NOT coalesce(has_data, false) THEN 'no_data' END AS reason,
            CASE WHEN typ IN ('bootstrap-insert', 'bootstarp-insert') THEN 'insert' ELSE typ END AS op
  FROM typed
), valid AS (
  SELECT * FROM checked WHERE reason IS NULL
), rules AS (
  SELECT DISTINCT source_table, operate_type, sink_type, sink_table,
    list_filter(list_transform(string_split(coalesce(sink_columns, ''), ','), lambda x: trim(x)), lambda x: x <> '') AS cols,
    coalesce(nullif(trim(sink_pk), ''), 'id') AS pk_col
  FROM routing_rules
), matched AS (
  SELECT v.*, r.sink_type, r.sink_table, r.cols, r.pk_col
  FROM valid v JOIN rules r ON v.tbl = r.source_table AND v.op = r.operate_type
), cells AS (
  SELECT m.seq, m.tbl, m.op, m.sink_type, m.sink_table, m.pk_col, e.key AS col,
         json_extract_string(e.value, '$') AS val
  FROM matched m, json_each(m.j, '$.data') e
  WHERE len(m.cols) = 0 OR list_contains(m.cols, e.key)
), dim_cells AS (
  SELECT c.*, k.val AS pk FROM cells c
  JOIN cells k ON k.seq = c.seq AND k.sink_table = c.sink_table AND k.col = c.pk_col
  WHERE c.sink_type = 'hbase' AND k.val IS NOT NULL
)
"""

REJECTED_CHANGES_SQL = CHANGES_PRELUDE + "SELECT seq, reason, line FROM checked WHERE reason IS NOT NULL"

UNMATCHED_CHANGES_SQL = CHANGES_PRELUDE + r"""
SELECT v.seq, v.tbl AS source_table, v.op, v.db AS database FROM valid v
WHERE NOT EXISTS (SELECT 1 FROM rules r WHERE r.source_table = v.tbl AND r.operate_type = v.op)
"""

CHANGE_VOLUME_BY_TABLE_SQL = CHANGES_PRELUDE + r"""
SELECT tbl AS source_table, op,
       strftime(epoch_ms(((ts_sec * 1000 + 28800000) // 3600000) * 3600000), '%Y-%m-%d %H:%M:%S') AS hour,
       count(*) AS n, count(DISTINCT line) AS n_lines
FROM valid GROUP BY 1, 2, 3
"""

ROUTE_DB_CHANGES_SQL = CHANGES_PRELUDE + r"""
SELECT m.seq, m.tbl AS source_table, m.op, m.sink_type, m.sink_table,
       map_from_entries(coalesce((SELECT list((c.col, c.val)) FROM cells c WHERE c.seq = m.seq), [])) AS data
FROM matched m WHERE m.sink_type IN ('kafka', 'hbase')
"""


def _upsert(remove_deleted: bool) -> str:
    keep = "WHERE last_op <> 'delete'" if remove_deleted else ""
    return CHANGES_PRELUDE + f"""
, latest AS (
  SELECT sink_table, pk, col, arg_max(val, seq) AS val, max(seq) AS col_seq FROM dim_cells GROUP BY 1, 2, 3
), last_change AS (
  SELECT sink_table, pk, max(seq) AS last_seq, arg_max(op, seq) AS last_op FROM dim_cells GROUP BY 1, 2
), rows AS (
  SELECT l.sink_table, l.pk, map_from_entries(list((l.col, l.val))) AS "row" FROM latest l GROUP BY 1, 2
)
SELECT r.sink_table, r.pk, r."row", c.last_seq FROM rows r JOIN last_change c USING (sink_table, pk) {keep}
"""


UPSERT_DIMENSIONS_SQL = _upsert(False)
UPSERT_DIMENSIONS_REMOVE_DELETED_SQL = _upsert(True)

ORDER_WIDE_PRELUDE = CHANGES_PRELUDE + r"""
, ins AS (SELECT * FROM matched WHERE op = 'insert')
, o AS (
  SELECT seq, TRY_CAST(json_extract_string(j, '$.data.id') AS BIGINT) AS id,
    TRY_CAST(json_extract_string(j, '$.data.province_id') AS BIGINT) AS province_id,
    json_extract_string(j, '$.data.order_status') AS order_status,
    TRY_CAST(json_extract_string(j, '$.data.user_id') AS BIGINT) AS user_id,
    TRY_CAST(json_extract_string(j, '$.data.total_amount') AS DECIMAL(16,2)) AS total_amount,
    TRY_CAST(json_extract_string(j, '$.data.activity_reduce_amount') AS DECIMAL(16,2)) AS activity_reduce_amount,
    TRY_CAST(json_extract_string(j, '$.data.coupon_reduce_amount') AS DECIMAL(16,2)) AS coupon_reduce_amount,
    TRY_CAST(json_extract_string(j, '$.data.original_total_amount') AS DECIMAL(16,2)) AS original_total_amount,
    TRY_CAST(json_extract_string(j, '$.data.feight_fee') AS DECIMAL(16,2)) AS feight_fee,
    json_extract_string(j, '$.data.create_time') AS create_time,
    json_extract_string(j, '$.data.create_date') AS create_date,
    epoch_ms(try_strptime(json_extract_string(j, '$.data.create_time'), '%Y-%m-%d %H:%M:%S')) - 28800000 AS create_ms
  FROM ins WHERE tbl = 'order_info'
), d AS (
  SELECT seq, TRY_CAST(json_extract_string(j, '$.data.id') AS BIGINT) AS id,
    TRY_CAST(json_extract_string(j, '$.data.order_id') AS BIGINT) AS order_id,
    TRY_CAST(json_extract_string(j, '$.data.sku_id') AS BIGINT) AS sku_id,
    TRY_CAST(json_extract_string(j, '$.data.order_price') AS DECIMAL(16,2)) AS order_price,
    TRY_CAST(json_extract_string(j, '$.data.sku_num') AS BIGINT) AS sku_num,
    json_extract_string(j, '$.data.sku_name') AS sku_name,
    TRY_CAST(json_extract_string(j, '$.data.split_total_amount') AS DECIMAL(16,2)) AS split_total_amount,
    TRY_CAST(json_extract_string(j, '$.data.split_activity_amount') AS DECIMAL(16,2)) AS split_activity_amount,
    TRY_CAST(json_extract_string(j, '$.data.split_coupon_amount') AS DECIMAL(16,2)) AS split_coupon_amount,
    epoch_ms(try_strptime(json_extract_string(j, '$.data.create_time'), '%Y-%m-%d %H:%M:%S')) - 28800000 AS create_ms
  FROM ins WHERE tbl = 'order_detail'
), p AS (
  SELECT seq, TRY_CAST(json_extract_string(j, '$.data.id') AS BIGINT) AS id,
    TRY_CAST(json_extract_string(j, '$.data.order_id') AS BIGINT) AS order_id,
    TRY_CAST(json_extract_string(j, '$.data.user_id') AS BIGINT) AS user_id,
    TRY_CAST(json_extract_string(j, '$.data.total_amount') AS DECIMAL(16,2)) AS total_amount,
    json_extract_string(j, '$.data.subject') AS subject,
    json_extract_string(j, '$.data.payment_type') AS payment_type,
    json_extract_string(j, '$.data.create_time') AS create_time,
    json_extract_string(j, '$.data.callback_time') AS callback_time,
    epoch_ms(try_strptime(json_extract_string(j, '$.data.callback_time'), '%Y-%m-%d %H:%M:%S')) - 28800000 AS callback_ms
  FROM ins WHERE tbl = 'payment_info'
), dim AS (
  SELECT sink_table, pk, col, arg_max(val, seq) AS val, true AS hit FROM dim_cells GROUP BY 1, 2, 3
), dimrow AS (
  SELECT sink_table, pk, map_from_entries(list((col, val))) AS r FROM dim GROUP BY 1, 2
), u AS (SELECT pk, r['gender'] AS gender, r['birthday'] AS birthday FROM dimrow WHERE sink_table = 'dim_user_info')
, pr AS (SELECT pk, r['name'] AS name, r['area_code'] AS area_code, r['iso_code'] AS iso_code,
                r['iso_3166_2'] AS iso_3166_2 FROM dimrow WHERE sink_table = 'dim_base_province')
, sk AS (SELECT pk, r['sku_name'] AS sku_name, TRY_CAST(r['spu_id'] AS BIGINT) AS spu_id,
                TRY_CAST(r['tm_id'] AS BIGINT) AS tm_id, TRY_CAST(r['category3_id'] AS BIGINT) AS category3_id
         FROM dimrow WHERE sink_table = 'dim_sku_info')
, sp AS (SELECT pk, r['spu_name'] AS spu_name FROM dimrow WHERE sink_table = 'dim_spu_info')
, tm AS (SELECT pk, r['tm_name'] AS tm_name FROM dimrow WHERE sink_table = 'dim_base_trademark')
, c3 AS (SELECT pk, r['name'] AS name FROM dimrow WHERE sink_table = 'dim_base_category3')
, wide AS (
  SELECT d.id AS detail_id, o.id AS order_id, d.sku_id, d.order_price, d.sku_num,
    CASE WHEN sk.pk IS NOT NULL THEN sk.sku_name ELSE d.sku_name END AS sku_name,
    o.province_id, o.order_status, o.user_id, o.total_amount, o.activity_reduce_amount, o.coupon_reduce_amount,
    o.original_total_amount, o.feight_fee, CAST(NULL AS DECIMAL(16,2)) AS split_feight_fee,
    d.split_activity_amount, d.split_coupon_amount, d.split_total_amount,
    CAST(NULL AS VARCHAR) AS expire_time, o.create_time, CAST(NULL AS VARCHAR) AS operate_time, o.create_date,
    CAST(NULL AS VARCHAR) AS create_hour,
    pr.name AS province_name, pr.area_code AS province_area_code, pr.iso_code AS province_iso_code,
    pr.iso_3166_2 AS province_3166_2_code,
    CAST(floor(datediff('day', TRY_CAST(u.birthday AS DATE), DATE '2026-03-09') / 365) AS INTEGER) AS user_age,
    u.gender AS user_gender, sk.spu_id, sk.tm_id, sk.category3_id, sp.spu_name, tm.tm_name,
    c3.name AS category3_name, o.create_ms
  FROM o JOIN d ON d.order_id = o.id AND d.create_ms BETWEEN o.create_ms - 5 AND o.create_ms + 5
  LEFT JOIN u ON u.pk = CAST(o.user_id AS VARCHAR)
  LEFT JOIN pr ON pr.pk = CAST(o.province_id AS VARCHAR)
  LEFT JOIN sk ON sk.pk = CAST(d.sku_id AS VARCHAR)
  LEFT JOIN sp ON sp.pk = CAST(sk.spu_id AS VARCHAR)
  LEFT JOIN tm ON tm.pk = CAST(sk.tm_id AS VARCHAR)
  LEFT JOIN c3 ON c3.pk = CAST(sk.category3_id AS VARCHAR)
), wd AS (
  SELECT DISTINCT *, DATE '1970-01-01' + CAST((create_ms + 28800000) // 86400000 AS INTEGER) AS day FROM wide
)
"""

WIDE_COLUMNS = (
    "detail_id, order_id, sku_id, order_price, sku_num, sku_name, province_id, order_status, user_id, "
    "total_amount, activity_reduce_amount, coupon_reduce_amount, original_total_amount, feight_fee, "
    "split_feight_fee, split_activity_amount, split_coupon_amount, split_total_amount, expire_time, "
    "create_time, operate_time, create_date, create_hour, province_name, province_area_code, "
    "province_iso_code, province_3166_2_code, user_age, user_gender, spu_id, tm_id, category3_id, "
    "spu_name, tm_name, category3_name")

BUILD_ORDER_WIDE_SQL = ORDER_WIDE_PRELUDE + f"SELECT {WIDE_COLUMNS} FROM wide"

BUILD_PAYMENT_WIDE_SQL = ORDER_WIDE_PRELUDE + r"""
SELECT p.id AS payment_id, p.subject, p.payment_type, p.create_time AS payment_create_time, p.callback_time,
  w.detail_id, p.order_id, w.sku_id, w.order_price, w.sku_num, w.sku_name, w.province_id, w.order_status,
  p.user_id, p.total_amount, w.activity_reduce_amount, w.coupon_reduce_amount, w.original_total_amount,
  w.feight_fee, w.split_feight_fee, w.split_activity_amount, w.split_coupon_amount, w.split_total_amount,
  w.province_name, w.province_area_code, w.province_iso_code, w.province_3166_2_code, w.user_age,
  w.user_gender, w.spu_id, w.tm_id, w.category3_id, w.spu_name, w.tm_name, w.category3_name,
  w.create_time AS order_create_time
FROM p JOIN wide w ON w.order_id = p.order_id AND w.create_ms BETWEEN p.callback_ms - 1800000 AND p.callback_ms
WHERE p.callback_ms IS NOT NULL
"""

GMV_BY_PROVINCE_DAILY_SQL = ORDER_WIDE_PRELUDE + r"""
SELECT day, province_id, max(province_name) AS province_name, sum(split_total_amount) AS revenue,
  count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers, count(*) AS lines
FROM wd GROUP BY day, province_id
"""

SALES_BY_CATEGORY_DAILY_SQL = ORDER_WIDE_PRELUDE + r"""
SELECT day, category3_id, max(category3_name) AS category3_name, sum(split_total_amount) AS revenue,
  sum(coalesce(sku_num, 0))::BIGINT AS units, count(DISTINCT order_id) AS orders
FROM wd GROUP BY day, category3_id
"""

SALES_BY_TRADEMARK_DAILY_SQL = ORDER_WIDE_PRELUDE + r"""
SELECT day, tm_id, max(tm_name) AS tm_name, sum(split_total_amount) AS revenue,
  sum(coalesce(sku_num, 0))::BIGINT AS units, count(DISTINCT order_id) AS orders
FROM wd GROUP BY day, tm_id
"""

TOP_SKUS_DAILY_SQL = ORDER_WIDE_PRELUDE + r"""
, per AS (SELECT day, sku_id, min(sku_name) AS sku_name, sum(split_total_amount) AS revenue,
                 sum(coalesce(sku_num, 0))::BIGINT AS units FROM wd WHERE sku_id IS NOT NULL GROUP BY day, sku_id)
, ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY revenue DESC NULLS LAST, sku_id) AS INTEGER) AS rank FROM per)
SELECT day, rank, sku_id, sku_name, revenue, units FROM ranked WHERE rank <= 10
"""

USER_ORDER_SUMMARY_SQL = ORDER_WIDE_PRELUDE + r"""
SELECT user_id, count(DISTINCT order_id) AS orders, count(*) AS lines, sum(coalesce(sku_num, 0))::BIGINT AS units,
  sum(split_total_amount) AS revenue, min(create_time) AS first_order_time, max(create_time) AS last_order_time,
  count(DISTINCT sku_id) AS distinct_skus
FROM wd WHERE user_id IS NOT NULL GROUP BY user_id
"""

UNPAID_ORDERS_SQL = ORDER_WIDE_PRELUDE + r"""
, firsts AS (
  SELECT id, arg_min((user_id, province_id, create_time, total_amount, create_ms),
                     (create_time IS NULL, create_time, seq)) AS f FROM o WHERE id IS NOT NULL GROUP BY id
), f AS (SELECT id, f[1] AS user_id, f[2] AS province_id, f[3] AS create_time, f[4] AS total_amount,
                f[5] AS create_ms FROM firsts)
SELECT f.id AS order_id, f.user_id, f.province_id, f.create_time, f.total_amount,
  EXISTS (SELECT 1 FROM p WHERE p.order_id = f.id AND p.callback_ms > f.create_ms + 1800000) AS has_late_payment
FROM f WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.order_id = f.id AND p.callback_ms BETWEEN f.create_ms AND f.create_ms + 1800000)
"""

PAYMENT_LATENCY_STATS_SQL = ORDER_WIDE_PRELUDE + r"""
, fo AS (SELECT id, arg_min(create_ms, seq) AS order_ms FROM o WHERE id IS NOT NULL GROUP BY id)
, l AS (SELECT p.payment_type, DATE '1970-01-01' + CAST((p.callback_ms + 28800000) // 86400000 AS INTEGER) AS day,
               CAST(floor((p.callback_ms - fo.order_ms) / 1000) AS BIGINT) AS latency_s
        FROM p JOIN fo ON fo.id = p.order_id WHERE p.callback_ms IS NOT NULL)
SELECT day, payment_type, count(*) AS payments, avg(latency_s) AS avg_latency_s, max(latency_s) AS max_latency_s,
  count(*) FILTER (WHERE latency_s > 1800) AS over_30min, count(*) FILTER (WHERE latency_s < 0) AS negative
FROM l GROUP BY day, payment_type
"""

CHANGE_ORACLES = {
    "rejected_changes": REJECTED_CHANGES_SQL,
    "unmatched_changes": UNMATCHED_CHANGES_SQL,
    "change_volume_by_table": CHANGE_VOLUME_BY_TABLE_SQL,
    "route_db_changes": ROUTE_DB_CHANGES_SQL,
    "upsert_dimensions": UPSERT_DIMENSIONS_SQL,
    "upsert_dimensions_remove_deleted": UPSERT_DIMENSIONS_REMOVE_DELETED_SQL,
    "build_order_wide": BUILD_ORDER_WIDE_SQL,
    "build_payment_wide": BUILD_PAYMENT_WIDE_SQL,
    "gmv_by_province_daily": GMV_BY_PROVINCE_DAILY_SQL,
    "sales_by_category_daily": SALES_BY_CATEGORY_DAILY_SQL,
    "sales_by_trademark_daily": SALES_BY_TRADEMARK_DAILY_SQL,
    "top_skus_daily": TOP_SKUS_DAILY_SQL,
    "user_order_summary": USER_ORDER_SUMMARY_SQL,
    "unpaid_orders": UNPAID_ORDERS_SQL,
    "payment_latency_stats": PAYMENT_LATENCY_STATS_SQL,
}

UNJOINED_ORDER_LINES_SQL = ORDER_WIDE_PRELUDE + r"""
, dd AS (SELECT DISTINCT * FROM d)
, near AS (
  SELECT dd.seq, min(abs(dd.create_ms - o.create_ms)) AS best, bool_or(abs(dd.create_ms - o.create_ms) <= 5) AS hit,
         arg_min(dd.create_ms - o.create_ms, abs(dd.create_ms - o.create_ms)) AS gap, count(o.id) AS n_orders
  FROM dd LEFT JOIN o ON o.id = dd.order_id GROUP BY dd.seq
)
SELECT dd.seq, dd.id AS detail_id, dd.order_id,
  CASE WHEN n.n_orders = 0 THEN 'no_order' WHEN dd.create_ms IS NULL THEN 'bad_time' ELSE 'time' END AS reason,
  CASE WHEN n.n_orders > 0 AND dd.create_ms IS NOT NULL THEN n.gap END AS gap_ms
FROM dd JOIN near n USING (seq) WHERE NOT coalesce(n.hit, false)
"""

ORDER_AMOUNT_RECONCILIATION_SQL = ORDER_WIDE_PRELUDE + r"""
, fo AS (SELECT id AS order_id, arg_min(total_amount, seq) AS total_amount, arg_min(feight_fee, seq) AS feight_fee
         FROM o WHERE id IS NOT NULL GROUP BY id)
, fl AS (SELECT id, arg_min(order_id, seq) AS order_id, arg_min(split_total_amount, seq) AS amt
         FROM d WHERE id IS NOT NULL GROUP BY id)
, per AS (SELECT order_id, count(*) AS n_lines, sum(coalesce(amt, 0)) AS total FROM fl GROUP BY order_id)
, j AS (SELECT fo.order_id, coalesce(per.n_lines, 0) AS n_lines, CAST(coalesce(per.total, 0) AS DECIMAL(18,2)) AS lines_total,
               CAST(fo.total_amount - fo.feight_fee AS DECIMAL(18,2)) AS expected
        FROM fo LEFT JOIN per USING (order_id))
SELECT order_id, n_lines, lines_total, expected, CAST(lines_total - expected AS DECIMAL(18,2)) AS diff
FROM j WHERE n_lines = 0 OR lines_total IS DISTINCT FROM expected
"""

SALES_BY_USER_DEMOGRAPHICS_SQL = ORDER_WIDE_PRELUDE + r"""
SELECT user_gender, CAST(floor(user_age / 10) * 10 AS INTEGER) AS age_band, sum(split_total_amount) AS revenue,
  count(DISTINCT user_id) AS buyers, count(DISTINCT order_id) AS orders
FROM wd GROUP BY 1, 2
"""

PAYMENT_CONVERSION_BY_PROVINCE_SQL = ORDER_WIDE_PRELUDE + r"""
, paid AS (SELECT DISTINCT p.order_id FROM p JOIN wide w ON w.order_id = p.order_id
           AND w.create_ms BETWEEN p.callback_ms - 1800000 AND p.callback_ms WHERE p.callback_ms IS NOT NULL)
, j AS (SELECT wd.*, paid.order_id IS NOT NULL AS is_paid FROM wd LEFT JOIN paid USING (order_id))
SELECT day, province_id, count(DISTINCT order_id) AS orders,
  count(DISTINCT CASE WHEN is_paid THEN order_id END) AS paid_orders,
  count(DISTINCT CASE WHEN is_paid THEN order_id END) / count(DISTINCT order_id) AS paid_share,
  coalesce(sum(CASE WHEN is_paid THEN split_total_amount END), 0) AS paid_revenue
FROM j GROUP BY day, province_id
"""

DIMENSION_LOOKUP_MISSES_SQL = ORDER_WIDE_PRELUDE + r"""
, flags AS (
  SELECT day, 'user' AS dimension, user_id IS NOT NULL AND user_gender IS NULL AND user_age IS NULL AS miss FROM wd
  UNION ALL SELECT day, 'province', province_id IS NOT NULL AND province_name IS NULL AND province_area_code IS NULL
    AND province_iso_code IS NULL AND province_3166_2_code IS NULL FROM wd
  UNION ALL SELECT day, 'sku', sku_id IS NOT NULL AND spu_id IS NULL AND tm_id IS NULL AND category3_id IS NULL FROM wd
  UNION ALL SELECT day, 'spu', spu_id IS NOT NULL AND spu_name IS NULL FROM wd
  UNION ALL SELECT day, 'trademark', tm_id IS NOT NULL AND tm_name IS NULL FROM wd
  UNION ALL SELECT day, 'category', category3_id IS NOT NULL AND category3_name IS NULL FROM wd
)
SELECT day, dimension, count(*) AS lines, count(*) FILTER (WHERE miss) AS misses FROM flags GROUP BY day, dimension
"""

CART_TO_ORDER_CONVERSION_SQL = ORDER_WIDE_PRELUDE + r"""
, carts AS (
  SELECT seq, json_extract_string(j, '$.data.user_id') AS u, json_extract_string(j, '$.data.sku_id') AS s,
         epoch_ms(try_strptime(json_extract_string(j, '$.data.create_time'), '%Y-%m-%d %H:%M:%S')) - 28800000 AS t
  FROM ins WHERE tbl = 'cart_info' AND sink_table = 'dwd_cart_info'
), ou AS (SELECT id, arg_min(user_id, seq) AS user_id FROM o WHERE id IS NOT NULL GROUP BY id)
, buys AS (SELECT CAST(ou.user_id AS VARCHAR) AS u, CAST(d.sku_id AS VARCHAR) AS s, d.create_ms AS t
           FROM d JOIN ou ON ou.id = d.order_id)
, marked AS (
  SELECT c.seq, DATE '1970-01-01' + CAST((c.t + 28800000) // 86400000 AS INTEGER) AS day,
    EXISTS (SELECT 1 FROM buys b WHERE b.u = c.u AND b.s = c.s AND b.t BETWEEN c.t AND c.t + 3 * 86400000) AS conv
  FROM carts c
)
SELECT day, count(*) AS carts, count(*) FILTER (WHERE conv) AS converted, count(*) FILTER (WHERE conv) / count(*) AS rate
FROM marked GROUP BY day
"""

CHANGE_ORACLES.update({
    "unjoined_order_lines": UNJOINED_ORDER_LINES_SQL,
    "order_amount_reconciliation": ORDER_AMOUNT_RECONCILIATION_SQL,
    "sales_by_user_demographics": SALES_BY_USER_DEMOGRAPHICS_SQL,
    "payment_conversion_by_province": PAYMENT_CONVERSION_BY_PROVINCE_SQL,
    "dimension_lookup_misses": DIMENSION_LOOKUP_MISSES_SQL,
    "cart_to_order_conversion": CART_TO_ORDER_CONVERSION_SQL,
})

DIMENSION_CHANGE_HISTORY_SQL = CHANGES_PRELUDE + r"""
, versions AS (SELECT DISTINCT sink_table, pk, seq, op FROM dim_cells)
, state AS (
  SELECT v.sink_table, v.pk, v.seq, c.col, arg_max(c.val, c.seq) AS val
  FROM versions v JOIN dim_cells c ON c.sink_table = v.sink_table AND c.pk = v.pk AND c.seq <= v.seq
  GROUP BY v.sink_table, v.pk, v.seq, c.col
), rows AS (SELECT sink_table, pk, seq, map_from_entries(list((col, val))) AS "row" FROM state GROUP BY 1, 2, 3)
SELECT v.sink_table, v.pk, v.seq AS valid_from_seq,
       lead(v.seq) OVER (PARTITION BY v.sink_table, v.pk ORDER BY v.seq) AS valid_to_seq, v.op, r."row"
FROM versions v JOIN rows r USING (sink_table, pk, seq)
"""

CHANGE_ORACLES["dimension_change_history"] = DIMENSION_CHANGE_HISTORY_SQL
