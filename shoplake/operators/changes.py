"""Database change records: parse, validate, normalise and route by rules.

A change is a JSON envelope ``{database, table, type, ts, data{...}, old{...}}``.
``data`` is read as MAP<STRING, VARIANT>, which keeps every value exact, and
also as MAP<STRING, STRING> text (strings unquoted, other values as JSON text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions import jsonv as J

# Reasons a change line is quarantined, in the order they are tested.
CHANGE_REJECT_REASONS = ("not_json", "no_table", "no_data")
# Snapshot spellings that mean "insert", including the misspelt one some capture tools emit.
INSERT_ALIASES = ("bootstrap-insert", "bootstarp-insert")
ROUTED_COLUMNS = ["seq", "source_table", "op", "sink_type", "sink_table", "data"]
# Sink types the router writes: fact topics and dimension tables.
FACT_SINK = "kafka"
DIMENSION_SINK = "hbase"
# Names of JSON types by the type that a parsed value reports; all others are numbers.
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array"}

# The fields of a change message, all taken in one pass over it.
CHANGE_FIELDS = "struct<database:string,table:variant,type:string,ts:variant,data:map<string,variant>>"


def normalize_change_type(type_col: Column) -> Column:
    """Initial-snapshot rows count as inserts."""
    return F.when(type_col.isin(*INSERT_ALIASES), F.lit("insert")).otherwise(type_col)


def parse_changes(raw: DataFrame) -> DataFrame:
    """Typed view of raw change messages; ``reason`` is null for a valid change."""
    parsed = J.with_object(raw, CHANGE_FIELDS)
    d = F.col("_doc")
    table = J.string_of(d["table"])
    data_v = d["data"]
    reason = (F.when(J.not_object(), F.lit("not_json"))
              .when(F.coalesce(table, F.lit("")) == "", F.lit("no_table"))
              .when(F.coalesce(F.size(data_v), F.lit(0)) <= 0, F.lit("no_data")))
    return parsed.select(
        "seq", "landed_at", "line",
        reason.alias("reason"),
        d["database"].alias("database"),
        table.alias("source_table"),
        d["type"].alias("type"),
        normalize_change_type(d["type"]).alias("op"),
        J.integer_of(d["ts"]).alias("ts_sec"),
        data_v.alias("data_v"),
    )


def distinct_messages(raw: DataFrame) -> DataFrame:
    """One row per message. Rows sharing a ``seq`` are copies, so a keys-only
    hash aggregate (combined map-side) removes them before any parsing."""
    return raw.select("seq", "landed_at", "line").distinct()


def rejected_changes(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("seq", "reason", "line")


def valid_changes(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).drop("reason")


def project_by_rule(data: Column, columns: Column) -> Column:
    """Keep the map keys named in the rule's column array; a null array keeps all."""
    return F.when(columns.isNull(), data).otherwise(
        F.map_filter(data, lambda k, _v: F.array_contains(columns, k)))


def route_changes(valid: DataFrame, rules: DataFrame) -> DataFrame:
    """Match each change to the rule on (table, normalised type) and project it.

    ``rules`` is the checked rule table (see ``sources.rules.load_routing_rules``).
    Output keeps the projected payload as text values (``data``) and as one JSON object with
    exact numbers (``value``).
    """
    r = rules.select(
        F.col("source_table").alias("_rt"), F.col("operate_type").alias("_ro"),
        "sink_type", "sink_table", "columns", "pk_column")
    joined = valid.join(r, (valid.source_table == r._rt) & (valid.op == r._ro), "inner")
    projected = project_by_rule(F.col("data_v"), F.col("columns"))
    return joined.select(
        "seq", "source_table", "op", "sink_type", "sink_table",
        J.text_map(projected).alias("data"),
        F.to_json(projected).alias("value"),
        "pk_column", "database", "ts_sec")


def routed_messages(routed: DataFrame) -> DataFrame:
    """Changes whose rule writes a fact topic or a dimension table; other sink types are dropped."""
    return routed.where(F.col("sink_type").isin(FACT_SINK, DIMENSION_SINK))


def unmatched_changes(valid: DataFrame, rules: DataFrame) -> DataFrame:
    r = rules.select(F.col("source_table").alias("_rt"), F.col("operate_type").alias("_ro"))
    return (valid.join(r, (valid.source_table == r._rt) & (valid.op == r._ro), "left_anti")
            .select("seq", "source_table", "op", "database"))


def fact_messages(routed: DataFrame) -> DataFrame:
    """Routed facts as topic messages: the projected payload alone, as JSON."""
    return (routed.where(F.col("sink_type") == FACT_SINK)
            .select(F.col("sink_table").alias("topic"), "seq", "value"))


def field_profile(valid: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per (``source_table``, ``op``, ``field``) that a payload carries or a rule's column list names.

    Values are counted by digest first, so a frequent value or a long text never
    travels more than once per task. Numbers of the same value are one value.
    ``sink_table`` is where the matching rule sends the field, null if nowhere.
    """
    key = ["source_table", "op", "field"]
    cells = valid.select("source_table", "op", "seq", F.explode("data_v").alias("field", "_v"))
    schema = F.regexp_extract(J.json_type(F.col("_v")), "^[A-Z]+", 0)
    kind = F.when(schema != "VOID", F.coalesce(F.try_element_at(
        F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair]), schema), F.lit("number")))
    values = cells.select(*key, "seq", kind.alias("kind"), F.unhex(F.md5(J.text_of(F.col("_v")))).alias("digest")).groupBy(
        *key, "digest").agg(F.count(F.lit(1)).alias("n"), F.collect_set("kind").alias("kinds"),
                            F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    named = rules.select("source_table", F.col("operate_type").alias("op"), F.explode("columns").alias("field"), F.lit(0).alias("n"))
    profile = values.unionByName(named, allowMissingColumns=True).groupBy(*key).agg(
        F.sum("n").alias("changes"), F.coalesce(F.sum(F.when(F.col("digest").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("digest").alias("distinct_values"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("kinds")))).alias("types"),
        F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"))
    sinks = rules.select("source_table", F.col("operate_type").alias("op"), F.col("sink_table").alias("_sink"), "columns")
    kept = F.col("columns").isNull() | F.array_contains("columns", F.col("field"))
    return profile.join(sinks, ["source_table", "op"], "left").select(
        *profile.columns, F.when(kept, F.col("_sink")).alias("sink_table"))
