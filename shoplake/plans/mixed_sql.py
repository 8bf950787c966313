"""Reference SQL (DuckDB) for jobs that read both topics, used to test them.

Each query joins the change prelude (wide orders) with the log prelude, whose
CTE names are prefixed so the two can share one WITH clause.
"""

import re

from shoplake.plans.change_sql import ORDER_WIDE_PRELUDE
from shoplake.plans.log_sql import VALID_LOGS_PRELUDE

_SHARED = r"\b(src|doc|typed|checked|valid)\b"
LOGS_AND_ORDERS_PRELUDE = ORDER_WIDE_PRELUDE + re.sub(_SHARED, r"l_\1", VALID_LOGS_PRELUDE).replace("WITH ", ", ", 1)

SKU_VIEW_TO_PURCHASE_SQL = LOGS_AND_ORDERS_PRELUDE + r"""
, views AS (SELECT day, page_item AS sku_id, mid, CASE WHEN uid <> '' THEN uid END AS uid
            FROM pages WHERE page_id = 'good_detail' AND page_item IS NOT NULL)
, buys AS (SELECT day, CAST(sku_id AS VARCHAR) AS sku_id, CAST(user_id AS VARCHAR) AS buyer FROM wd WHERE sku_id IS NOT NULL)
, keys AS (SELECT day, sku_id FROM views UNION SELECT day, sku_id FROM buys)
SELECT k.day, k.sku_id,
  (SELECT count(DISTINCT v.mid) FROM views v WHERE v.day = k.day AND v.sku_id = k.sku_id) AS viewers,
  (SELECT count(DISTINCT v.uid) FROM views v WHERE v.day = k.day AND v.sku_id = k.sku_id) AS logged_viewers,
  (SELECT count(DISTINCT b.buyer) FROM buys b WHERE b.day = k.day AND b.sku_id = k.sku_id) AS buyers,
  (SELECT count(DISTINCT b.buyer) FROM buys b WHERE b.day = k.day AND b.sku_id = k.sku_id AND EXISTS (
     SELECT 1 FROM views v WHERE v.day = k.day AND v.sku_id = k.sku_id AND v.uid = b.buyer)) AS viewer_buyers
FROM keys k
"""

VISITS_TO_ORDERS_DAILY_SQL = LOGS_AND_ORDERS_PRELUDE + r"""
, visitors AS (SELECT DISTINCT day, uid AS u FROM l_valid WHERE uid IS NOT NULL AND uid <> '')
, buyers AS (SELECT DISTINCT day, CAST(user_id AS VARCHAR) AS u FROM wd WHERE user_id IS NOT NULL)
, days AS (SELECT day FROM visitors UNION SELECT day FROM buyers)
, c AS (SELECT d.day,
          (SELECT count(*) FROM visitors v WHERE v.day = d.day) AS visitors,
          (SELECT count(*) FROM buyers b WHERE b.day = d.day) AS buyers,
          (SELECT count(*) FROM visitors v JOIN buyers b USING (day, u) WHERE v.day = d.day) AS visiting_buyers
        FROM days d)
SELECT day, visitors, buyers, visiting_buyers,
       CASE WHEN visitors > 0 THEN visiting_buyers / visitors END AS conversion FROM c
"""

VISITOR_REGION_NAMES_SQL = LOGS_AND_ORDERS_PRELUDE + r"""
, pcells AS (SELECT v.seq, json_extract_string(v.j, '$.data.id') AS pid, e.key AS col,
                    json_extract_string(e.value, '$') AS val
             FROM valid v, json_each(v.j, '$.data') e WHERE v.tbl = 'base_province')
, platest AS (SELECT pid, col, arg_max(val, seq) AS val FROM pcells WHERE pid IS NOT NULL GROUP BY pid, col)
, prov AS (SELECT TRY_CAST(pid AS BIGINT) AS province_id, map_from_entries(list((col, val))) AS r FROM platest GROUP BY pid)
, pv AS (SELECT province_id, r['name'] AS province_name, r['area_code'] AS area_code FROM prov)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY area_code ORDER BY province_id) AS rn
             FROM pv WHERE area_code IS NOT NULL)
, agg AS (SELECT day, ar, count(*) AS pv, count(DISTINCT mid) AS uv FROM pages GROUP BY day, ar)
SELECT a.day, a.ar, a.pv, a.uv, r.province_id, r.province_name
FROM agg a LEFT JOIN ranked r ON r.area_code = a.ar AND r.rn = 1
"""

DIMENSION_TABLE_DEFINITIONS_SQL = r"""
WITH r AS (
  SELECT DISTINCT * FROM routing_rules WHERE sink_type = 'hbase' AND operate_type = 'insert'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sink_table ORDER BY source_table) AS rn FROM r
), cols AS (
  SELECT *, list_filter(list_transform(string_split(coalesce(sink_columns, ''), ','), lambda x: trim(x)),
                        lambda x: x <> '') AS names FROM ranked WHERE rn = 1
)
SELECT sink_table, coalesce(nullif(trim(sink_pk), ''), 'id') AS pk,
       CASE WHEN len(names) = 0 THEN NULL ELSE names END AS columns, nullif(trim(sink_extend), '') AS extend
FROM cols
"""

MIXED_ORACLES = {
    "sku_view_to_purchase": SKU_VIEW_TO_PURCHASE_SQL,
    "visits_to_orders_daily": VISITS_TO_ORDERS_DAILY_SQL,
    "visitor_region_names": VISITOR_REGION_NAMES_SQL,
    "dimension_table_definitions": DIMENSION_TABLE_DEFINITIONS_SQL,
}
