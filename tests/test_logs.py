from pyspark.sql import functions as F

from conftest import app_log, topic
from shoplake.operators import applogs

DAY = 86_400_000
T0 = 1772380800000  # 2026-03-02 00:00 at UTC+08:00


def _pages(spark, logs):
    parsed = applogs.parse_app_logs(topic(spark, logs))
    return applogs.page_rows(applogs.repair_new_visitor(applogs.valid_logs(parsed)))


def test_reject_reasons_in_order(spark):
    # made-up log lines, some deliberately broken, for the test
    lines = [
        "{not json", "[1, 2]", '{"ts": 1, "page": {}}', '{"common": [], "ts": 1}',
        '{"common": {"mid": 7}, "ts": 1, "page": {}}', '{"common": {"mid": ""}, "ts": 1, "page": {}}',
        '{"common": {"mid": "m"}, "ts": "1", "page": {}}', '{"common": {"mid": "m"}, "ts": 1.5, "page": {}}',
        '{"common": {"mid": "m"}, "ts": 1, "start": {}}', '  {"common": {"mid": "m"}, "ts": 1, "page": {}}\r\n',
    ]
    got = {r.seq: r.reason for r in applogs.rejected_logs(applogs.parse_app_logs(topic(spark, lines))).collect()}
    assert got == {1: "not_json", 2: "not_json", 3: "no_common", 4: "no_common", 5: "no_mid", 6: "no_mid",
                   7: "no_ts", 8: "no_ts", 9: "no_body"}


def test_split_kinds(spark):
    two = [{"item": "1", "display_type": "query"}, {"item": "2", "display_type": "promotion"}]
    logs = [
        app_log("a", T0, page_id="home", start={"entry": "icon"}, displays=two),  # start wins
        app_log("a", T0 + 1, page_id="home", start={}),                            # empty start: a page
        app_log("a", T0 + 2, page_id="home", displays=two),                        # two displays, no page
        app_log("a", T0 + 3, page_id="home", displays=[]),                         # empty displays: a page
    ]
    split = applogs.split_logs(applogs.repair_new_visitor(applogs.valid_logs(applogs.parse_app_logs(topic(spark, logs)))))
    got = sorted((r.seq, r.pos, r.kind, r.item) for r in split.collect())
    assert got == [(1, 0, "start", None), (2, 0, "page", None), (3, 1, "display", "1"),
                   (3, 2, "display", "2"), (4, 0, "page", None)]


def test_new_visitor_repair(spark):
    logs = [app_log("a", T0 + 1000, "home", is_new="1"), app_log("a", T0 + 2000, "home", is_new="1"),
            app_log("a", T0 + DAY, "home", is_new="1"),
            app_log("b", T0, "home", is_new="0"), app_log("b", T0 + DAY, "home", is_new="1")]
    got = sorted((r.mid, r.ts, r.is_new) for r in _pages(spark, logs).collect())
    assert [g[2] for g in got] == ["1", "1", "0", "0", "1"]


def test_visitor_measures_invariants(sf0001, spark):
    from shoplake.plans import logs as L
    stats = L.visitor_stats(spark, sf0001)
    bad = stats.where((F.col("uv_ct") > F.col("sv_ct")) | (F.col("sv_ct") > F.col("pv_ct"))
                      | (F.col("uj_ct") > F.col("sv_ct")))
    assert bad.count() == 0
    assert stats.count() > 0


def test_count_ahead_brute_force(spark):
    import random
    from shoplake.operators.ordering import count_ahead
    rnd = random.Random(11)
    rows, t = [], 0
    for i in range(400):
        t += rnd.choice([0, 1, 599_999, 600_000, 600_001, 50, 1_200_000])
        rows.append((i, rnd.choice("ab"), rnd.choice("xy"), t, rnd.random() < 0.4))
    df = spark.createDataFrame(rows, "id int, k1 string, k2 string, ts bigint, hit boolean")
    got = {r.id: r.ahead for r in count_ahead(df, ["k1", "k2"], "ts", "hit", 1, 600_000).collect()}
    for i, k1, k2, ts, _ in rows:
        want = sum(1 for _, a, b, t2, h in rows if h and a == k1 and b == k2 and ts + 1 <= t2 <= ts + 600_000)
        assert got[i] == want


def test_pages_with_displays_can_count_as_views(spark):
    two = [{"item": "1", "display_type": "query"}]
    logs = [app_log("a", T0, "home", displays=two), app_log("a", T0 + 1, "mine", last="home")]
    valid = applogs.valid_logs(applogs.parse_app_logs(topic(spark, logs)))
    assert applogs.page_rows(valid).count() == 1
    assert applogs.page_rows(valid, displays_as_pages=True).count() == 2


def test_log_without_launch_or_page_is_valid_but_not_split(spark):
    # made-up lines: the device's first claim to be new comes with a lone error report
    day = 86_400_000
    logs = [app_log("m1", 1772380800000, is_new="1", err={"error_code": 7, "msg": "x"}),
            app_log("m1", 1772380800000 + day, "home", is_new="1")]
    parsed = applogs.parse_app_logs(topic(spark, logs))
    repaired = {r.seq: r.is_new for r in applogs.repair_new_visitor(applogs.valid_logs(parsed)).collect()}
    assert repaired == {1: "1", 2: "0"}
    assert [r.reason for r in applogs.rejected_logs(parsed).collect()] == ["no_body"]
    placed = applogs.logs_with_body(applogs.valid_logs(parsed))
    assert [(r.seq, r.is_new) for r in applogs.split_logs(applogs.repair_new_visitor(placed)).collect()] == [(2, "1")]


def test_fields_of_a_log_are_taken_in_one_pass(spark):
    plan = applogs.parse_app_logs(topic(spark, [app_log("m", T0, "home")]))._jdf.queryExecution().optimizedPlan().toString()
    assert "$.common" not in plan and "$.page" not in plan


def test_fields_of_the_wrong_kind_are_null_or_text(spark):
    # made-up log lines with misplaced values, for the test
    lines = ['{"common": {"mid": "m", "vc": {"a": 1}, "ch": null, "uid": 5}, "ts": 1, "page": {"page_id": 3, "during_time": "x"}, "err": []}',
             '{"common": {"mid": "m"}, "ts": 1, "page": [], "start": {"entry": "icon"}}']
    first, second = applogs.parse_app_logs(topic(spark, lines)).orderBy("seq").collect()
    assert (first.vc, first.ch, first.uid, first.page_id, first.during_time, first.has_err) == ('{"a":1}', None, None, "3", None, False)
    assert (second.reason, second.has_page, second.has_start, second.start_entry) == (None, False, True, "icon")
