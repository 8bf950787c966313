"""Change jobs: validate, route, report and upsert dimensions from ``db_changes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.localtime import DEFAULT_TZ, local_hour_text
from shoplake.operators import changes as C
from shoplake.operators import dimensions as D
from shoplake.sources.rules import load_routing_rules
from shoplake.plans.layers import layer
from shoplake.sources.tables import DB_CHANGES, ROUTING_RULES, read_db_changes, read_routing_rules


def parsed_changes(spark: SparkSession, root: str, topic: str = DB_CHANGES) -> DataFrame:
    """Each distinct message of a change topic parsed once, with its reject reason, as a layer."""
    def build() -> DataFrame:
        return C.parse_changes(C.distinct_messages(read_db_changes(spark, root, topic)))
    return layer(spark, root, "parsed_changes", (topic,), build, (topic,))


def rules(spark: SparkSession, root: str) -> DataFrame:
    return load_routing_rules(read_routing_rules(spark, root))


def routed(spark: SparkSession, root: str) -> DataFrame:
    """Valid changes matched to their rule and projected (all sink types).

    Materialized once as a layer: facts, dimensions and wide orders all read it.
    """
    def build() -> DataFrame:
        return C.route_changes(C.valid_changes(parsed_changes(spark, root)), rules(spark, root))
    return layer(spark, root, "routed_changes", (DB_CHANGES, ROUTING_RULES), build)


def route_db_changes(spark: SparkSession, root: str) -> DataFrame:
    """One row per routed message: facts for topics, changes for dimensions."""
    return C.routed_messages(routed(spark, root)).select(*C.ROUTED_COLUMNS)


def rejected_changes(spark: SparkSession, root: str) -> DataFrame:
    return C.rejected_changes(parsed_changes(spark, root))


def unmatched_changes(spark: SparkSession, root: str) -> DataFrame:
    return C.unmatched_changes(C.valid_changes(parsed_changes(spark, root)), rules(spark, root))


def routed_fact_topics(spark: SparkSession, root: str) -> DataFrame:
    return C.fact_messages(routed(spark, root))


def dimension_changes(spark: SparkSession, root: str) -> DataFrame:
    return D.dimension_changes(routed(spark, root))


def upsert_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return D.upsert_dimensions(dimension_changes(spark, root))


def upsert_dimensions_remove_deleted(spark: SparkSession, root: str) -> DataFrame:
    return D.upsert_dimensions(dimension_changes(spark, root), remove_deleted=True)


def dimension_change_history(spark: SparkSession, root: str) -> DataFrame:
    return D.dimension_history(dimension_changes(spark, root))


def dimension_table_definitions(spark: SparkSession, root: str) -> DataFrame:
    return D.dimension_definitions(rules(spark, root))


def change_volume_by_table(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Valid changes and distinct line texts per source table, operation and local hour."""
    valid = C.valid_changes(parsed_changes(spark, root))
    hour = local_hour_text(F.col("ts_sec") * F.lit(1000), tz)
    return (valid.withColumn("hour", hour)
            .groupBy("source_table", "op", "hour")
            .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("line").alias("n_lines")))


def change_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every field that changes carry or rules name: how often it is filled, with what, and where it goes."""
    return C.field_profile(C.valid_changes(parsed_changes(spark, root)), rules(spark, root))
