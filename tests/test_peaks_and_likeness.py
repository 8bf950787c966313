"""Peaks of active keys, recommendations and settlements on small made-up rows."""

import math
import random
from collections import defaultdict

from conftest import topic

from shoplake.operators.concurrency import peaks_per_slot
from shoplake.operators.recommend import recommend
from shoplake.plans.after_sales import order_settlement


def test_peaks_match_counting_every_moment(spark):
    rng = random.Random(5)
    rows = [(rng.choice("abcde"), s, s + rng.choice([0, 0, 3, 9, 10, 25])) for s in [rng.randrange(-40, 120) for _ in range(60)]]
    rows += rows[:5] + [("a", 200, 229), ("a", 230, 230), ("b", 229, 400)]
    for shift in (0, 4):
        expected = set()
        for slot in {(s + shift) // 10 for _, s, _ in rows}:
            online = {t: {k for k, a, b in rows if a <= t <= b} for t in range(slot * 10 - shift, slot * 10 - shift + 10)}
            peak = max(len(keys) for keys in online.values())
            first = min(t for t, keys in online.items() if len(keys) == peak)
            expected.add((slot * 10 - shift, len(set().union(*online.values())), peak, first))
        spans = spark.createDataFrame(rows, "k string, start bigint, end bigint")
        assert {tuple(r) for r in peaks_per_slot(spans, "k", 10, shift).collect()} == expected


def test_no_spans_give_no_peaks(spark):
    assert peaks_per_slot(spark.createDataFrame([], "k string, start bigint, end bigint"), "k", 10).count() == 0


def test_recommendations_match_plain_python(spark):
    rng = random.Random(3)
    bought = {(rng.randrange(12), rng.randrange(9)) for _ in range(50)} | {(99, s) for s in range(9)} | {(98, 50)}
    buyers = defaultdict(set)
    for user, sku in bought:
        buyers[sku].add(user)
    like = lambda i, j: len(buyers[i] & buyers[j]) / math.sqrt(len(buyers[i]) * len(buyers[j]))
    expected = []
    for user in {u for u, _ in bought}:
        own = {s for u, s in bought if u == user}
        scores = [(-round(sum(like(i, j) for j in own), 6), i) for i in buyers if i not in own]
        expected += [(user, n, i, -s) for n, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:4], 1)]
    rows = recommend(spark.createDataFrame(sorted(bought), "user_id bigint, sku_id bigint"), top=4).collect()
    assert sorted(map(tuple, rows)) == sorted(expected) and 99 not in {r.user_id for r in rows}


def test_recommendations_do_not_depend_on_blocks(spark, monkeypatch):
    rng = random.Random(4)
    bought = spark.createDataFrame(sorted({(rng.randrange(40), rng.randrange(25)) for _ in range(200)}), "user_id bigint, sku_id bigint")
    whole = sorted(map(tuple, recommend(bought, top=5).collect()))
    monkeypatch.setattr("shoplake.operators.recommend.PURCHASES", 60)
    monkeypatch.setattr("shoplake.operators.recommend.LIKENESSES", 100)
    assert sorted(map(tuple, recommend(bought, top=5).collect())) == whole


def test_each_settlement_state(spark, tmp_path):
    at = "2026-03-02 10:00:00"
    order = lambda i, due: {"table": "order_info", "type": "insert", "data": {"id": i, "total_amount": due}}
    payment = lambda i, o, paid, called=at: {"table": "payment_info", "type": "insert",
                                             "data": {"id": i, "order_id": o, "total_amount": paid, "callback_time": called}}
    refund = lambda i, o, back, status="0702": {"table": "order_refund_info", "type": "insert",
                                                "data": {"id": i, "order_id": o, "refund_amount": back, "refund_status": status}}
    shop = [order(1, 10.0), order(2, 10.0), order(3, 10.0), order(4, 10.0), order(5, 10.0), order(6, None),
            payment(1, 1, 10.0), payment(1, 1, 10.0), payment(2, 2, 4.0), payment(3, 2, 5.0), payment(4, 3, 11.0), payment(5, 4, 10.0, None),
            payment(6, 5, 10.0), payment(7, 7, 1.0)]
    topic(spark, shop).write.parquet(f"{tmp_path}/db_changes.parquet")
    topic(spark, [refund(1, 5, 6.0), refund(2, 5, 6.0), refund(3, 1, 99.0, "0701")]).write.parquet(f"{tmp_path}/after_sales_changes.parquet")
    rows = {r.order_id: (r.payments, float(r.paid), float(r.refunded), r.state) for r in order_settlement(spark, str(tmp_path)).collect()}
    assert rows == {1: (1, 10, 0, "settled"), 2: (2, 9, 0, "underpaid"), 3: (1, 11, 0, "overpaid"), 4: (0, 0, 0, "unpaid"),
                    5: (1, 10, 12, "over_refunded"), 6: (0, 0, 0, "no_due"), 7: (1, 1, 0, "no_due")}
