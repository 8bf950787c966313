"""Erasing deleted users from stored topics. All people and messages here are made up for the tests."""

import json

from conftest import app_log, topic

from shoplake.operators.erasure import PERSONAL_KEYS, blank_message
from shoplake.plans.privacy import erase_deleted_users


def _change(table, op="insert", **data):
    return {"database": "shop", "table": table, "type": op, "data": data}


def test_only_personal_values_change():
    line = ' {"type":"update", "data" : {"id":7,"name":"A \\"B\\" {x}","total":11005.60,"extra":{"name":"kept", "n":1.50}}, "old":{"email" : "a@b","n":null}}\r\n'
    text, data = blank_message(line, ("data", "old"))
    assert text == line.replace('"A \\"B\\" {x}"', "null").replace('"a@b"', "null")
    assert data == {"id": "7", "name": None, "total": "11005.60", "extra": '{"name":"kept", "n":1.50}'}


def test_messages_without_payload_or_with_odd_values():
    for line in ('{}', '{"data":null}', '{"data":[1]}', '{"data":{}}'):
        assert blank_message(line, ("data", "old")) == (line, {})
    line = '{"data":{"name":{"first":["x"]},"bad":"\\ud800"}}'
    assert blank_message(line, ("data",)) == ('{"data":{"name":null,"bad":"\\ud800"}}', {"name": None, "bad": "?"})


def test_topics_are_written_anew(spark, tmp_path):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    logs = [app_log("d1", 1772400000000, "home"), app_log("d2", 1772400000000, "home"), "cut {", app_log("d3", 1, "home")]
    logs[0]["common"]["uid"], logs[1]["common"]["uid"] = "5", "6"
    changes = [_change("user_info", id=5, name="N", user_level="2"), _change("user_info", "delete", id=5, name="N"),
               _change("user_info", id=5, name="again"), _change("order_info", id=1, user_id=5, consignee="C", total_amount=1.5),
               _change("order_info", id=5, user_id=6, consignee="D"), _change("user_info", id=6, name="M"),
               {"type": "insert", "data": {"name": "?"}}, {"table": "order_info", "type": "bootstrap-start", "data": {}}]
    refunds = [_change("order_refund_info", id=1, user_id="5", refund_reason_txt="R"), _change("order_refund_info", id=2, refund_reason_txt="S")]
    given = {"log_lines": topic(spark, logs), "db_changes": topic(spark, changes).unionByName(topic(spark, changes[:1])),
             "after_sales_changes": topic(spark, refunds)}
    for name, rows in given.items():
        rows.write.parquet(f"{root}/{name}.parquet")
    report = {(r.topic, r.seq): r.data for r in erase_deleted_users(spark, root, out).collect()}
    assert sorted(report) == [("after_sales", 1), ("change", 1), ("change", 2), ("change", 3), ("change", 4), ("log", 1)]
    assert report["change", 4] == {"id": "1", "user_id": "5", "consignee": None, "total_amount": "1.5"}
    assert report["log", 1]["uid"] is None and report["log", 1]["mid"] == "d1"

    def rows(folder, name):
        return sorted((r.seq, r.line) for r in spark.read.parquet(f"{folder}/{name}.parquet").collect())
    for name, left_out in (("log_lines", [3]), ("db_changes", [7]), ("after_sales_changes", [])):
        before, after = rows(root, name), rows(out, name)
        assert [seq for seq, _ in rows(f"{out}/quarantine", name)] == left_out
        assert [seq for seq, _ in after] == [seq for seq, _ in before if seq not in left_out]
        touched = {seq for kind, seq in report if kind == {"log_lines": "log", "db_changes": "change"}.get(name, "after_sales")}
        for (seq, new), (_, old) in zip(after, [r for r in before if r[0] not in left_out]):
            assert (new != old) == (seq in touched)
            assert new == old or {json.dumps(new).count(x) for x in ('"N"', "again", '"C"', '"R"')} == {0}


def test_whole_tables_against_plain_python(spark, sf001):
    def parsed(name):
        table = spark.read.parquet(f"{sf001}/{name}.parquet").select("seq", "line").distinct().collect()
        for seq, line in table:
            try:
                doc = json.loads(line, parse_float=str, parse_int=str)
            except ValueError:
                continue
            if isinstance(doc, dict):
                yield seq, doc

    changes = {kind: [(s, d) for s, d in parsed(name) if d.get("table") and isinstance(d.get("data"), dict) and d["data"]]
               for kind, name in (("change", "db_changes"), ("after_sales", "after_sales_changes"))}
    gone = {d["data"].get("id") for rows in changes.values() for _, d in rows if d["table"] == "user_info" and d["type"] == "delete"}
    messages = [(k, s, d["data"], d["data"].get("id" if d["table"] == "user_info" else "user_id")) for k, rows in changes.items() for s, d in rows]
    messages += [("log", s, d["common"], d["common"].get("uid")) for s, d in parsed("log_lines") if isinstance(d.get("common"), dict)]
    expected = {(k, s): {name: None if name in PERSONAL_KEYS else v for name, v in data.items()}
                for k, s, data, user in messages if user is not None and user in gone}
    got = {(r.topic, r.seq): r.data for r in erase_deleted_users(spark, sf001).collect()}
    assert got == expected and len(got) > 3
