"""Log jobs: the log split and the visit tables built on it.

Each job reads the raw log topic table ``log_lines`` of a warehouse folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.localtime import DEFAULT_TZ, local_day
from shoplake.operators import applogs, visits
from shoplake.plans.layers import layer
from shoplake.sources.tables import LOG_LINES, read_log_lines


def parsed_logs(spark: SparkSession, root: str) -> DataFrame:
    """Every log line parsed once, with its reject reason, as a layer.

    Materializing the parsed columns also keeps the validity filter from being
    pushed below the parse, where it would re-parse each line per condition.
    """
    def build() -> DataFrame:
        return applogs.parse_app_logs(read_log_lines(spark, root))
    return layer(spark, root, "parsed_logs", (LOG_LINES,), build)


def valid_log_rows(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Valid logs with their local day, flags as sent."""
    return applogs.valid_logs(parsed_logs(spark, root), tz).drop("line", "reason")


def page_views(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Page rows of valid logs, flags as sent (no repair needed)."""
    return applogs.page_rows(valid_log_rows(spark, root, tz))


def repaired_logs(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Valid logs with the new-visitor flag repaired."""
    return applogs.repair_new_visitor(valid_log_rows(spark, root, tz))


def repaired_pages(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    return applogs.page_rows(repaired_logs(spark, root, tz))


def _with_repaired_flag(spark: SparkSession, root: str, rows: DataFrame, tz: str) -> DataFrame:
    """Repair the new-visitor flag of a few chosen rows, after they were chosen."""
    dated = rows.withColumn("day", local_day(F.col("ts"), tz))
    return applogs.repair_new_visitor(dated, valid_log_rows(spark, root, tz)).select(rows.columns)


def split_app_logs(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Start, display and page rows of all valid logs, ``is_new`` repaired."""
    logs = applogs.logs_with_body(valid_log_rows(spark, root, tz))
    return applogs.split_logs(applogs.repair_new_visitor(logs)).select(*applogs.SPLIT_COLUMNS)


def rejected_logs(spark: SparkSession, root: str) -> DataFrame:
    return applogs.rejected_logs(parsed_logs(spark, root))


def write_log_split(spark: SparkSession, root: str, out_dir: str, tz: str = DEFAULT_TZ) -> dict[str, str]:
    """Write the three split outputs and the quarantine as tables under ``out_dir``.

    Each row keeps the raw ``line`` it came from, and with it all fields not named here.
    Each output is overwritten as a whole, so a rerun over the same input leaves
    the same rows and no duplicates.
    """
    parsed = parsed_logs(spark, root)
    logs = applogs.logs_with_body(applogs.valid_logs(parsed, tz))
    split = applogs.split_logs(applogs.repair_new_visitor(logs))
    paths = {}
    for kind, name in (("start", "dwd_start_log"), ("display", "dwd_display_log"), ("page", "dwd_page_log")):
        path = os.path.join(out_dir, name)
        split.where(F.col("kind") == kind).select(*applogs.SPLIT_COLUMNS, "line").write.mode("overwrite").parquet(path)
        paths[kind] = path
    paths["rejected"] = os.path.join(out_dir, "rejected_logs")
    applogs.rejected_logs(parsed).write.mode("overwrite").parquet(paths["rejected"])
    return paths


def daily_unique_visits(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    return _with_repaired_flag(spark, root, visits.daily_unique_visits(page_views(spark, root, tz), tz), tz)


def detect_bounces(spark: SparkSession, root: str, timeout_ms: int = visits.BOUNCE_TIMEOUT_MS,
                   tz: str = DEFAULT_TZ) -> DataFrame:
    return _with_repaired_flag(spark, root, visits.detect_bounces(page_views(spark, root, tz), timeout_ms), tz)


def visitor_stats(spark: SparkSession, root: str, window_ms: int = visits.VISITOR_WINDOW_MS,
                  tz: str = DEFAULT_TZ) -> DataFrame:
    """Views, unique visitors, sessions, bounces and time on page per 10 s window
    and (version, channel, region, visitor type)."""
    return visits.visitor_stats(repaired_pages(spark, root, tz), window_ms, tz)


def visitor_stats_daily(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The visitor measures per local calendar day."""
    return visits.visitor_stats(repaired_pages(spark, root, tz), None, tz)
