import pytest

from conftest import topic
from shoplake.operators import changes as C
from shoplake.operators import dimensions as D
from shoplake.sources.rules import RuleSetError, load_routing_rules

RULE_COLS = "source_table string, operate_type string, sink_type string, sink_table string, " \
            "sink_columns string, sink_pk string, sink_extend string"


def _rules(spark, rows):
    return load_routing_rules(spark.createDataFrame(rows, RULE_COLS))


def _routed(spark, lines, rules):
    return C.route_changes(C.valid_changes(C.parse_changes(topic(spark, lines))), rules)


def change(table, typ, data, database="shop", ts=1772380800):
    """A made-up change envelope for tests."""
    return {"database": database, "table": table, "type": typ, "ts": ts, "data": data}


def test_reject_reasons(spark):
    # made-up change lines, some deliberately broken, for the test
    lines = ["{trunc", '{"table": 5, "data": {"id": 1}}', '{"table": "", "data": {"id": 1}}',
             '{"table": "t", "data": null}', '{"table": "t", "data": {}}', '{"table": "t"}',
             '{"table": "t", "data": [1]}', '{"table": "t", "type": "insert", "data": {"id": 1}}']
    got = {r.seq: r.reason for r in C.rejected_changes(C.parse_changes(topic(spark, lines))).collect()}
    assert got == {1: "not_json", 2: "no_table", 3: "no_table", 4: "no_data", 5: "no_data", 6: "no_data",
                   7: "no_data"}


def test_rule_set_checks(spark):
    with pytest.raises(RuleSetError):
        _rules(spark, [])
    with pytest.raises(RuleSetError):
        _rules(spark, [("t", "insert", "kafka", "a", None, None, None), ("t", "insert", "kafka", "b", None, None, None)])
    same = ("t", "insert", "kafka", "a", None, None, None)
    assert _rules(spark, [same, same]).count() == 1


def test_routing_and_projection(spark):
    rules = _rules(spark, [
        ("t", "insert", "kafka", "dwd_t", " id , b ,missing", None, None),
        ("u", "insert", "hbase", "dim_u", None, None, None),
        ("c", "insert", "clickhouse", "dws_c", None, None, None)])
    lines = [change("t", "bootstrap-insert", {"id": 1, "b": 11.00, "c": "x"}),
             change("t", "bootstarp-insert", {"id": 2, "b": None}),
             change("u", "insert", {"id": 3, "name": "n"}, database="shop_archive"),
             change("c", "insert", {"id": 4}),
             change("t", "delete", {"id": 5})]
    valid = C.valid_changes(C.parse_changes(topic(spark, lines)))
    routed = C.routed_messages(C.route_changes(valid, rules))
    got = {r.seq: (r.sink_table, r.op, dict(r.data)) for r in routed.collect()}
    assert got == {1: ("dwd_t", "insert", {"id": "1", "b": "11.0"}), 2: ("dwd_t", "insert", {"id": "2", "b": None}),
                   3: ("dim_u", "insert", {"id": "3", "name": "n"})}
    unmatched = [(r.seq, r.source_table, r.op) for r in C.unmatched_changes(valid, rules).collect()]
    assert unmatched == [(5, "t", "delete")]


def test_upsert_semantics(spark):
    rules = _rules(spark, [(t, op, "hbase", "dim_u", None, None, None) for t, op in
                           [("u", "insert"), ("u", "update"), ("u", "delete")]])
    lines = [(10, change("u", "insert", {"id": 1, "a": "x", "b": "y"})),
             (30, change("u", "update", {"id": 1, "b": None})),
             (20, change("u", "update", {"id": 1, "a": "older"})),   # replayed older change loses to seq 30? no: a only
             (40, change("u", "insert", {"id": 2, "a": "z"})),
             (50, change("u", "delete", {"id": 2})),
             (60, change("u", "insert", {"id": 3, "a": "p"})),
             (70, change("u", "delete", {"id": 3})),
             (80, change("u", "update", {"id": 3, "b": "q"})),
             (90, change("u", "insert", {"a": "no key"}))]
    dims = D.dimension_changes(_routed(spark, lines, rules))
    keep = {r.pk: (dict(r.row), r.last_seq) for r in D.upsert_dimensions(dims).collect()}
    assert keep == {"1": ({"id": "1", "a": "older", "b": None}, 30), "2": ({"id": "2", "a": "z"}, 50),
                    "3": ({"id": "3", "a": "p", "b": "q"}, 80)}
    removed = {r.pk for r in D.upsert_dimensions(dims, remove_deleted=True).collect()}
    assert removed == {"1", "3"}
    history = sorted((r.pk, r.valid_from_seq, r.valid_to_seq, dict(r.row)) for r in D.dimension_history(dims).collect())
    assert history[:3] == [("1", 10, 20, {"id": "1", "a": "x", "b": "y"}),
                           ("1", 20, 30, {"id": "1", "a": "older", "b": "y"}),
                           ("1", 30, None, {"id": "1", "a": "older", "b": None})]


def test_dimension_definitions(spark):
    rules = _rules(spark, [("b", "insert", "hbase", "dim_x", " id, n ,", "", " SALT_BUCKETS = 3"),
                           ("a", "insert", "hbase", "dim_x", None, "code", None),
                           ("a", "update", "hbase", "dim_y", None, None, None)])
    got = [tuple(r) for r in D.dimension_definitions(rules).collect()]
    assert got == [("dim_x", "code", None, None)]


def test_lookup_takes_first_match(spark):
    facts = spark.createDataFrame([(1, "a"), (2, "b"), (3, "z")], "id bigint, code string")
    dim = spark.createDataFrame([("10", "a", "x"), ("5", "a", "y"), ("7", "b", "w")], "pk string, code string, v string")
    got = sorted(tuple(r) for r in D.lookup_by_columns(facts, dim, {"code": "code"}, "pk", ["pk", "v"]).collect())
    assert got == [(1, "a", "10", "x"), (2, "b", "7", "w"), (3, "z", None, None)]


def test_history_across_seq_buckets(spark):
    # versions of one key spread over many small seq buckets, with gaps: brute force agrees
    import random
    rnd = random.Random(5)
    rows, seq, state, expected = [], 0, {}, []
    for _ in range(60):
        seq += rnd.choice([1, 2, 7, 40])
        data = {"id": "1", rnd.choice("abc"): rnd.choice(["x", "y", None])}
        rows.append(("dim", "1", seq, "update", data))
        state.update(data)
        expected.append((seq, dict(state)))
    changes = spark.createDataFrame(rows, "sink_table string, pk string, seq bigint, op string, data map<string,string>")
    got = sorted((r.valid_from_seq, r.valid_to_seq, dict(r.row)) for r in D.dimension_history(changes, bucket=8).collect())
    want = [(s, expected[i + 1][0] if i + 1 < len(expected) else None, st) for i, (s, st) in enumerate(expected)]
    assert got == want
