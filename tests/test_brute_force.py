"""Jobs without reference SQL, checked against plain-Python versions."""

import json
import os
from decimal import Decimal

import pyarrow.parquet as pq

from shoplake.plans import changes, log_reports, logs


def test_fact_messages_equal_projected_payloads(spark, sf001):
    rules = {(r["source_table"], r["operate_type"]): r
             for r in pq.read_table(os.path.join(sf001, "routing_rules.parquet")).to_pylist()}
    want = {}
    for r in pq.read_table(os.path.join(sf001, "db_changes.parquet")).to_pylist():
        try:
            d = json.loads(r["line"].strip(), parse_float=Decimal)
        except ValueError:
            continue
        if not (isinstance(d, dict) and isinstance(d.get("table"), str) and d["table"]
                and isinstance(d.get("data"), dict) and d["data"]):
            continue
        op = "insert" if d.get("type") in ("bootstrap-insert", "bootstarp-insert") else d.get("type")
        rule = rules.get((d["table"], op))
        if not rule or rule["sink_type"] != "kafka":
            continue
        cols = [c.strip() for c in (rule["sink_columns"] or "").split(",") if c.strip()]
        want[r["seq"]] = (rule["sink_table"], {k: v for k, v in d["data"].items() if not cols or k in cols})
    got = {r.seq: (r.topic, json.loads(r.value, parse_float=Decimal))
           for r in changes.routed_fact_topics(spark, sf001).collect()}
    assert got == want


def test_stitching_equals_union_find(spark, sf001):
    edges = {(r.mid, r.uid) for r in logs.valid_log_rows(spark, sf001)
             .where("uid is not null and uid != ''").select("mid", "uid").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for m, u in edges:
        parent[find(("m", m))] = find(("u", u))
    groups = {}
    for m, u in edges:
        groups.setdefault(find(("m", m)), set()).update({("m", m), ("u", u)})
    want = {}
    for g in groups.values():
        uids = sorted(x[1] for x in g if x[0] == "u")
        mids = [x[1] for x in g if x[0] == "m"]
        for m in mids:
            want[m] = (uids[0], len(mids), len(uids))
    got = {r.mid: (r.person_id, r.group_devices, r.group_users)
           for r in log_reports.device_user_stitching(spark, sf001).collect()}
    assert got == want


def test_approximations_within_bounds(spark, sf001):
    from pyspark.sql import functions as F
    exact = (logs.valid_log_rows(spark, sf001).groupBy("day", "ch").agg(F.countDistinct("mid").alias("n")))
    approx = log_reports.approx_daily_unique_devices(spark, sf001)
    rows = exact.join(approx, ["day", "ch"], "full").collect()
    for r in rows:
        assert r.n is not None and r.devices is not None
        assert abs(r.devices - r.n) <= (2 if r.n <= 100 else 0.05 * r.n)
    pages = logs.page_views(spark, sf001).where(F.col("during_time").isNotNull())
    values = {}
    for r in pages.select("page_id", "during_time").collect():
        values.setdefault(r.page_id, []).append(r.during_time)
    for r in log_reports.approx_page_dwell_quantiles(spark, sf001).collect():
        vs = sorted(values[r.page_id])
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            lo, hi = (q - 0.01) * len(vs), (q + 0.01) * len(vs)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert any(lo - 1 <= k <= hi + 1 for k in ranks)


def test_order_wide_json_round_trip(spark, sf001):
    from shoplake.plans import orders
    wide = orders.build_order_wide(spark, sf001)
    rows = [r.asDict() for r in wide.collect()]
    messages = [json.loads(r.value, parse_float=Decimal) for r in orders.export_order_wide_json(spark, sf001).collect()]

    def key(d):
        return json.dumps(d, sort_keys=True, default=str)

    want = sorted(key({k: (v if not isinstance(v, float) else Decimal(str(v))) for k, v in r.items() if v is not None})
                  for r in rows)
    assert sorted(key(m) for m in messages) == want
    assert all("." in str(m["order_price"]) for m in messages if "order_price" in m)
