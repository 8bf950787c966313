"""Blank the personal data of chosen users inside stored messages, leaving every other byte as it was."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions import jsonv as J

# Keys whose values name, describe or quote a person.
PERSONAL_KEYS = frozenset((
    "uid", "login_name", "nick_name", "passwd", "name", "phone_num", "email", "head_img", "birthday", "gender",
    "consignee", "consignee_tel", "delivery_address", "order_comment", "comment_txt", "refund_reason_txt"))

_read = json.JSONDecoder(strict=False).raw_decode


def _entries(text: str, at: int) -> Iterator[tuple[str, int, int]]:
    """Key, value start and value end of each entry of the JSON object that begins at ``at``."""
    def skip(i: int) -> int:
        while text[i] in J.MESSAGE_WHITESPACE:
            i += 1
        return i

    at = skip(at + 1)
    while text[at] != "}":
        key, at = _read(text, at)
        start = skip(skip(at) + 1)
        _, end = _read(text, start)
        yield key, start, end
        at = skip(end)
        at = skip(at + 1) if text[at] == "," else at


def _value_text(value: str) -> str | None:
    """Strings unquoted, JSON null as None, other values as written."""
    if value.startswith('"'):
        return _read(value)[0].encode("utf-8", "replace").decode()
    return None if value == "null" else value


def blank_message(line: str, objects: Sequence[str]) -> tuple[str, dict[str, str | None]]:
    """The message with personal values of the named objects set to null, and the first object's entries after that."""
    kept, done, shown = [], 0, {}
    for name, start, _ in _entries(line, line.index("{")):
        if name not in objects or line[start] != "{":
            continue
        for key, a, b in _entries(line, start):
            personal = key in PERSONAL_KEYS
            if personal:
                kept += [line[done:a], "null"]
                done = b
            if name == objects[0]:
                shown[key] = None if personal else _value_text(line[a:b])
    return "".join(kept) + line[done:], shown


def blanked(line: Column, objects: Sequence[str]) -> Column:
    """``blank_message`` of a column, as a struct of ``line`` and ``data``."""
    @F.pandas_udf("line string, data map<string,string>")
    def blank(lines: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([blank_message(text, objects) for text in lines], columns=["line", "data"])
    return blank(line)


def mark_users(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``chosen``: whether the message's ``owner`` is among ``users`` (one column, ``owner``).

    Messages without an owner get keys of their own, so they don't meet in one task.
    """
    key = F.coalesce(F.concat(F.lit("user "), "owner"), F.concat(F.lit("seq "), F.col("seq").cast("string")))
    listed = users.select(F.concat(F.lit("user "), "owner").alias("_key"), F.lit(True).alias("chosen")).distinct()
    return messages.withColumn("_key", key).join(listed, "_key", "left").drop("_key").withColumn(
        "chosen", F.coalesce("chosen", F.lit(False)))
