"""Batch access to the raw topic tables and staged intermediate tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


LOG_LINES = "log_lines"
DB_CHANGES = "db_changes"
AFTER_SALES_CHANGES = "after_sales_changes"
ROUTING_RULES = "routing_rules"

# Raw topic layout: offset, landing instant and the message text.
TOPIC_SCHEMA = "seq BIGINT, landed_at TIMESTAMP, line STRING"
RULE_SCHEMA = ("source_table STRING, operate_type STRING, sink_type STRING, sink_table STRING, "
               "sink_columns STRING, sink_pk STRING, sink_extend STRING")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a warehouse folder, stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_log_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LOG_LINES).select("seq", "landed_at", "line")


def read_db_changes(spark: SparkSession, root: str, topic: str = DB_CHANGES) -> DataFrame:
    return read_table(spark, root, topic).select("seq", "landed_at", "line")


def read_routing_rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ROUTING_RULES)
