"""Batch pipelines: each reads a warehouse folder and writes its output tables.

These are the end-to-end jobs of the warehouse in batch form. Every output is
overwritten whole, so rerunning a pipeline on the same input leaves the same
tables. The streaming forms live in ``shoplake.streaming``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.localtime import DEFAULT_TZ
from shoplake.operators import changes as C
from shoplake.operators import dimensions as D
from shoplake.operators import orders as O
from shoplake.plans import changes, logs, orders


def _write(df: DataFrame, out_dir: str, name: str, partition_by: str | None = None) -> str:
    path = os.path.join(out_dir, name)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return path


def log_pipeline(spark: SparkSession, root: str, out_dir: str, tz: str = DEFAULT_TZ) -> dict[str, str]:
    """Raw logs to start, display and page tables plus the quarantine."""
    return logs.write_log_split(spark, root, out_dir, tz)


def cdc_pipeline(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Raw changes to fact topics (one folder per topic), dimension tables (one
    folder per table), the quarantine and the unmatched report."""
    r = changes.routed(spark, root)
    routed = C.routed_messages(r)
    dims = D.upsert_dimensions(D.dimension_changes(routed))
    return {
        "dimensions": _write(dims, out_dir, "dimensions", "sink_table"),
        "topics": _write(C.fact_messages(routed), out_dir, "topics", "topic"),
        "rejected": _write(changes.rejected_changes(spark, root), out_dir, "rejected_changes"),
        "unmatched": _write(changes.unmatched_changes(spark, root), out_dir, "unmatched_changes"),
    }


def unique_visit_pipeline(spark: SparkSession, root: str, out_dir: str, tz: str = DEFAULT_TZ) -> str:
    return _write(logs.daily_unique_visits(spark, root, tz), out_dir, "dwm_unique_visit")


def bounce_pipeline(spark: SparkSession, root: str, out_dir: str, tz: str = DEFAULT_TZ) -> str:
    return _write(logs.detect_bounces(spark, root, tz=tz), out_dir, "dwm_user_jump_detail")


def order_wide_pipeline(spark: SparkSession, root: str, out_dir: str, tz: str = DEFAULT_TZ) -> dict[str, str]:
    """Wide orders as a table and as JSON messages for the downstream topic."""
    wide = orders.build_order_wide(spark, root, tz)
    return {"table": _write(wide, out_dir, "dwm_order_wide"),
            "topic": _write(O.to_json_records(wide, "detail_id"), out_dir, "dwm_order_wide_json")}


def payment_wide_pipeline(spark: SparkSession, root: str, out_dir: str, tz: str = DEFAULT_TZ) -> dict[str, str]:
    return {"table": _write(orders.build_payment_wide(spark, root, tz), out_dir, "dwm_payment_wide"),
            "rejected": _write(orders.rejected_payments(spark, root, tz), out_dir, "rejected_payments")}


def visitor_stats_pipeline(spark: SparkSession, root: str, out_dir: str, tz: str = DEFAULT_TZ) -> str:
    stats = logs.visitor_stats(spark, root, tz=tz).withColumn("stat_date", F.substring("stt", 1, 10))
    return _write(stats, out_dir, "dws_visitor_stats", "stat_date")
