"""Properties on generated input: one split branch per log, idempotent upserts."""

import random

from pyspark.sql import functions as F

from conftest import app_log, topic
from shoplake.operators import applogs
from shoplake.operators import dimensions as D

T0 = 1772380800000


def _random_logs(seed, n=300):
    rnd = random.Random(seed)
    logs = []
    for i in range(n):
        kind = rnd.choice(["start", "page", "display", "empty_displays", "start_and_page"])
        displays = [{"item": str(rnd.randint(1, 5)), "display_type": "query"} for _ in range(rnd.randint(1, 3))]
        if kind == "start":
            logs.append(app_log(f"m{i % 7}", T0 + i, start={"entry": "icon"}))
        elif kind == "page":
            logs.append(app_log(f"m{i % 7}", T0 + i, "home"))
        elif kind == "display":
            logs.append(app_log(f"m{i % 7}", T0 + i, "home", displays=displays))
        elif kind == "empty_displays":
            logs.append(app_log(f"m{i % 7}", T0 + i, "home", displays=[]))
        else:
            logs.append(app_log(f"m{i % 7}", T0 + i, "home", start={"entry": "push"}, displays=displays))
    return logs


def test_each_valid_log_takes_one_branch(spark):
    logs = _random_logs(1)
    valid = applogs.valid_logs(applogs.parse_app_logs(topic(spark, logs)))
    split = applogs.split_logs(applogs.repair_new_visitor(valid))
    kinds = split.groupBy("seq").agg(F.countDistinct("kind").alias("k"), F.count(F.lit(1)).alias("n"),
                                     F.first("kind").alias("kind"))
    assert kinds.where("k != 1").count() == 0
    assert kinds.count() == valid.count() == len(logs)
    expected_rows = sum(len(d.get("displays") or []) if "start" not in d and d.get("displays") else 1 for d in logs)
    assert split.count() == expected_rows


def test_dimension_merge_is_idempotent(spark):
    rnd = random.Random(2)
    rows = [("dim", str(rnd.randint(1, 5)), seq, rnd.choice(["insert", "update", "delete"]),
             {"id": "x", rnd.choice("ab"): rnd.choice(["1", "2", None])}) for seq in range(1, 200)]
    changes = spark.createDataFrame(rows, "sink_table string, pk string, seq bigint, op string, data map<string,string>")
    cells = D.change_cells(changes)
    once = D.merge_cells(cells)
    twice = D.merge_cells(once.unionByName(cells))
    def canon(df):
        return sorted(tuple(r) for r in df.collect())
    assert canon(once) == canon(twice)
    replay_old = D.merge_cells(once.unionByName(cells.where(F.col("col_seq") < 100)))
    assert canon(replay_old) == canon(once)
