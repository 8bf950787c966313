"""Reading open JSON documents as VARIANT columns.

Messages are parsed once into a VARIANT, which keeps each value's JSON type
(so a string id can be told from a number) and keeps numbers exact. Fields are
then read with ``try_variant_get``, which never fails a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# White space trimmed around a message before it is parsed: space, tab, CR, LF.
MESSAGE_WHITESPACE = " \t\r\n"


def trimmed(line: Column) -> Column:
    return F.trim(line, F.lit(MESSAGE_WHITESPACE))


def parse_object(line: Column, fields: str = "variant") -> Column:
    """The message when its trimmed text is one JSON object and nothing else, else null.

    It is a VARIANT, or a struct of the ``fields`` wanted, each null when absent or of another kind.

    The parser stops after the first value, so the text is read inside an array,
    followed by its own length: what comes after a complete object shifts or hides
    that number.
    Of a repeated key the last value counts, as common JSON readers have it; the
    active session is set to allow that.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = trimmed(line)
    inside = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.length(text).cast("string"), F.lit("]")))
    alone = (F.try_variant_get(inside, "$[1]", "bigint") == F.length(text)) & F.try_variant_get(inside, "$[2]", "variant").isNull()
    return F.when(text.startswith("{") & alone, F.try_variant_get(inside, "$[0]", fields))


def with_object(raw: DataFrame, fields: str = "variant") -> DataFrame:
    """Raw messages (``seq``, ``landed_at``, ``line``) with the parsed object, or its ``fields``, as ``_doc``.

    Each line is parsed once. A filter whose condition reads ``_part`` stays above the
    parse; any other is moved below it and parses the line again for each field it reads.
    """
    return raw.select("seq", "landed_at", "line", parse_object(F.col("line"), fields).alias("_doc"), F.spark_partition_id().alias("_part"))


def not_object() -> Column:
    """Whether a message of ``with_object`` is no JSON object (``_part`` is never negative)."""
    return F.col("_doc").isNull() | (F.col("_part") < 0)


def field(doc: Column, path: str) -> Column:
    """The sub-document at a JSON path, or null when absent."""
    return F.try_variant_get(doc, path, "variant")


def json_type(value: Column) -> Column:
    """JSON type of a VARIANT: STRING, BIGINT (any integer), DECIMAL(p,s), DOUBLE,
    BOOLEAN, VOID (JSON null), OBJECT<...> or ARRAY<...>; null when absent."""
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    return F.coalesce(json_type(value).startswith("OBJECT"), F.lit(False))


def is_integer(value: Column) -> Column:
    return F.coalesce(json_type(value) == "BIGINT", F.lit(False))


def is_string(value: Column) -> Column:
    return F.coalesce(json_type(value) == "STRING", F.lit(False))


def string_of(value: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(is_string(value), F.try_variant_get(value, "$", "string"))


def integer_of(value: Column) -> Column:
    """The value when it is a JSON integer, else null."""
    return F.when(is_integer(value), F.try_variant_get(value, "$", "bigint"))


def text_at(doc: Column, path: str) -> Column:
    """The value at a path as text (strings unquoted), in one lookup."""
    return F.try_variant_get(doc, path, "string")


def text_of(value: Column) -> Column:
    """Strings unquoted, other JSON values as their JSON text, JSON null as null.

    A non-integer number is written as a JSON reader renders a double: without
    trailing zeros but with at least one decimal (``146.00`` gives ``146.0``,
    ``11005.60`` gives ``11005.6``); integers keep all their digits.
    """
    plain = F.try_variant_get(value, "$", "string")
    is_decimal = F.coalesce(json_type(value).startswith("DECIMAL"), F.lit(False))
    return F.when(is_decimal & ~plain.contains("."), F.concat(plain, F.lit(".0"))).otherwise(plain)


def object_map(value: Column) -> Column:
    """A JSON object as MAP<STRING, VARIANT>; null for anything else."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def text_map(values: Column) -> Column:
    """MAP<STRING, VARIANT> to MAP<STRING, STRING> with ``text_of`` per value."""
    return F.transform_values(values, lambda _k, v: text_of(v))


def non_empty_object(value: Column) -> Column:
    return F.coalesce(F.size(object_map(value)) > 0, F.lit(False))
