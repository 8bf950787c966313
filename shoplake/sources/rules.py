"""Routing rules: check and normalise the rule table.

The checks are one aggregate over the table, so it may have any size. As it is
normally small, the planner broadcasts it by the size of its files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULE_COLUMNS = ["source_table", "operate_type", "sink_type", "sink_table", "sink_columns", "sink_pk", "sink_extend"]
RULE_KEY = ["source_table", "operate_type"]


class RuleSetError(ValueError):
    """The rule table is empty or names one (source_table, operate_type) twice."""


def _stripped(text: Column) -> Column:
    """The text without white space around it; null if nothing is left."""
    return F.nullif(F.trim(text, F.lit(" \t\r\n\x0b\x0c")), F.lit(""))


def load_routing_rules(rules: DataFrame) -> DataFrame:
    """Checked rules with ``columns`` (array, or null to keep all), ``pk_column`` and ``extend``.

    Exact copies of a row count once. Raises ``RuleSetError`` for an empty set
    or two different rules for one (source_table, operate_type).
    """
    given = rules.select(*RULE_COLUMNS)
    versions = given.groupBy(*RULE_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
    keys = versions.groupBy(*RULE_KEY).agg(F.count(F.lit(1)).alias("versions"), F.sum("rows").alias("rows"))
    found = keys.agg(F.count(F.lit(1)).alias("keys"), F.sum("rows").alias("rows"),
                     F.min(F.when(F.col("versions") > 1, F.struct(*RULE_KEY))).alias("twice")).first()
    if not found["keys"]:
        raise RuleSetError("the rule set is empty")
    if found["twice"]:
        raise RuleSetError(f"rule for {tuple(found['twice'])} given twice")
    if found["rows"] > found["keys"]:
        given = given.distinct()
    names = F.array_compact(F.transform(F.split("sink_columns", ","), _stripped))
    return given.select("*", F.when(F.size(names) > 0, names).alias("columns"),
                        F.coalesce(_stripped(F.col("sink_pk")), F.lit("id")).alias("pk_column"), _stripped(F.col("sink_extend")).alias("extend"))


def read_rules_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """The rule table from a relational database, in the same layout as the file form."""
    return spark.read.jdbc(url, table, properties=properties or {}).select(*RULE_COLUMNS)
