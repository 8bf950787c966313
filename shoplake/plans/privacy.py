"""Erase deleted users from the stored topics of a warehouse folder."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import jsonv as J
from shoplake.operators import changes as C
from shoplake.operators.erasure import blanked, mark_users
from shoplake.plans.changes import parsed_changes
from shoplake.session import scratch_path
from shoplake.sources.store import saved
from shoplake.sources.tables import AFTER_SALES_CHANGES, DB_CHANGES, LOG_LINES, read_table, table_path

USER_TABLE = "user_info"
# Topics with their short names and the objects that can hold personal data, the payload first.
TOPICS = {LOG_LINES: ("log", ("common",)), DB_CHANGES: ("change", ("data", "old")),
          AFTER_SALES_CHANGES: ("after_sales", ("data", "old"))}


def _user_of_change() -> F.Column:
    key = F.when(F.col("source_table") == USER_TABLE, F.lit("id")).otherwise(F.lit("user_id"))
    return J.text_of(F.try_element_at("data_v", key))


def deleted_users(spark: SparkSession, root: str) -> DataFrame:
    """Ids, as text, of users with a delete in either change topic, whatever came after it."""
    parts = [C.valid_changes(parsed_changes(spark, root, topic)) for topic in (DB_CHANGES, AFTER_SALES_CHANGES)]
    gone = reduce(DataFrame.unionByName, parts).where((F.col("source_table") == USER_TABLE) & (F.col("op") == "delete"))
    return gone.select(_user_of_change().alias("owner")).where("owner IS NOT NULL").distinct()


def _with_owner(messages: DataFrame, topic: str) -> DataFrame:
    """Each message with its user and whether it could be read at all."""
    if topic == LOG_LINES:
        doc = messages.withColumn("_doc", J.parse_object(F.col("line")))
        return doc.select("seq", "landed_at", "line", J.text_of(J.field(F.col("_doc"), "$.common.uid")).alias("owner"),
                          F.col("_doc").isNotNull().alias("readable"))
    owner = F.when(F.col("reason").isNull(), _user_of_change())
    # A payload without a table can't be traced to a user; an envelope without a payload holds no data.
    readable = F.coalesce(~F.col("reason").isin("not_json", "no_table"), F.lit(True))
    return C.parse_changes(messages).select("seq", "landed_at", "line", owner.alias("owner"), readable.alias("readable"))


def erase_deleted_users(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every topic anew without the personal data of deleted users; return what was blanked.

    ``out`` (a new folder; by default one in the shared working folder) gets each
    topic under its own name, other messages byte for byte, and under
    ``quarantine`` the lines that can't be read and may hold anyone's data. The
    result has one row per blanked message: ``topic``, ``seq`` and its payload.
    """
    out = out or scratch_path(spark, "erased")
    users = saved(deleted_users(spark, root), "deleted-users")
    reports = []
    for topic, (name, objects) in TOPICS.items():
        marked = saved(mark_users(_with_owner(read_table(spark, root, topic), topic), users), f"marked-{name}")
        new = saved(marked.where("chosen").select("seq", "landed_at", blanked(F.col("line"), objects).alias("new")).select(
            "seq", "landed_at", "new.*"), f"blanked-{name}")
        kept = marked.where("readable AND NOT chosen").select("seq", "landed_at", "line")
        kept.unionByName(new.drop("data")).write.parquet(table_path(out, topic))
        marked.where("NOT readable").select("seq", "landed_at", "line").write.parquet(
            table_path(os.path.join(out, "quarantine"), topic))
        reports.append(new.select(F.lit(name).alias("topic"), "seq", "data").dropDuplicates(["seq"]))
    return reduce(DataFrame.unionByName, reports)
