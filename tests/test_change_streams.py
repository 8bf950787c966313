"""The change stream on small topics made up for the test: repeated deliveries, edited rules, replays and catalog tables."""

import uuid

import pytest
from pyspark.sql import functions as F

from conftest import topic
from shoplake.sources.rules import load_routing_rules

RULES = ("source_table string, operate_type string, sink_type string, sink_table string, sink_columns string, sink_pk string, sink_extend string")


@pytest.fixture
def database(spark):
    return f"test_{uuid.uuid4().hex[:12]}"


def user(op="insert", **data):
    return {"database": "shop", "table": "user", "type": op, "data": data}


def write_rules(spark, path, columns, *more):
    rows = [("user", op, "hbase", "dim_user", columns, None, None) for op in ("insert", "update", "delete")]
    spark.createDataFrame([*rows, ("sale", "insert", "kafka", "sales", None, None, None), *more], RULES).write.mode("overwrite").parquet(path)


def sale(i, **more):
    return {"database": "shop", "table": "sale", "type": "insert", "data": {"id": i, **more}}


def test_rule_sets_of_any_size(spark):
    rules = spark.range(150_000).select(
        F.concat(F.lit("t"), F.col("id")).alias("source_table"), F.lit("insert").alias("operate_type"), F.lit("kafka").alias("sink_type"),
        F.lit("x").alias("sink_table"), F.lit(" a ,, b\t").alias("sink_columns"), F.lit(" ").alias("sink_pk"), F.lit(None).cast("string").alias("sink_extend"))
    loaded = load_routing_rules(rules.unionByName(rules.limit(5)))
    assert loaded.count() == 150_000
    assert loaded.select("columns", "pk_column", "extend").distinct().collect() == [(["a", "b"], "id", None)]
