"""Wide orders whose dimension values changed after the order line arrived."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.localtime import DEFAULT_TZ
from shoplake.operators import orders as O
from shoplake.plans.changes import dimension_changes, dimension_change_history
from shoplake.plans.layers import layer
from shoplake.plans.orders import dimensions, facts
from shoplake.sources.store import saved
from shoplake.sources.tables import DB_CHANGES, ROUTING_RULES

#: What the dimensions add to a wide order line.
DIMENSION_FIELDS = ["province_name", "province_area_code", "province_iso_code", "province_3166_2_code", "user_age", "user_gender",
                    "sku_name", "spu_id", "tm_id", "category3_id", "spu_name", "tm_name", "category3_name"]
CHANGE_OF = {"dim_user_info": "user_id", "dim_base_province": "province_id", "dim_sku_info": "sku_id",
             "dim_spu_info": "spu_id", "dim_base_trademark": "tm_id", "dim_base_category3": "category3_id"}


def _arrived_lines(spark: SparkSession, root: str, tz: str) -> DataFrame:
    """Each line id once, as first delivered with its order; it arrived with the later of the two messages."""
    o, d, _ = facts(spark, root, tz)
    pairs = O.join_order_lines(o, d).where("detail_id IS NOT NULL")
    first = pairs.groupBy("detail_id").agg(F.min_by(F.struct(*pairs.columns), F.struct("line_seq", "order_seq")).alias("pair"))
    return first.select("pair.*").withColumn("arrival", F.greatest("line_seq", "order_seq"))


def outdated_lines(spark: SparkSession, root: str, tz: str = DEFAULT_TZ, as_of: str = O.DEFAULT_AS_OF) -> DataFrame:
    """(before, after) of each line that one of its dimensions changed since it arrived.

    Only lines whose own keys changed later are looked up again as of their arrival.
    """
    def build() -> DataFrame:
        lines = _arrived_lines(spark, root, tz)
        now = O.enrich_order_wide(lines, dimensions(spark, root), as_of, keep=("arrival",))
        latest = dimension_changes(spark, root).groupBy("sink_table", "pk").agg(F.max("seq").alias("changed"))
        for table, key in CHANGE_OF.items():
            own = latest.where(F.col("sink_table") == table).select(F.col("pk").alias(f"_{key}"), F.col("changed").alias(f"_{key}_changed"))
            now = now.join(own, F.col(key).cast("string") == F.col(f"_{key}"), "left")
        now = now.where(F.greatest(*[F.col(f"_{key}_changed") for key in CHANGE_OF.values()]) > F.col("arrival"))
        now = now.select("detail_id", F.struct(*O.ORDER_WIDE_COLUMNS).alias("after"))
        now = saved(now, "changed-lines")
        again = saved(lines.join(now.select("detail_id"), "detail_id", "left_semi"), "lines-to-compare")
        versions = layer(spark, root, "dimension_history", (DB_CHANGES, ROUTING_RULES), lambda: dimension_change_history(spark, root))
        then = O.enrich_order_wide(again, versions, as_of, O.lookup_at_arrival)
        return now.join(then.select("detail_id", F.struct(*O.ORDER_WIDE_COLUMNS).alias("before")), "detail_id")
    return layer(spark, root, "outdated_lines", (DB_CHANGES, ROUTING_RULES), build, (tz, as_of))


def wide_order_corrections(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """One row per line and field whose value is no longer the one that the line was sent with; null is a value."""
    fields = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"before.{c}").cast("string").alias("old_value"),
                                F.col(f"after.{c}").cast("string").alias("new_value")) for c in DIMENSION_FIELDS])
    changed = F.filter(fields, lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    return outdated_lines(spark, root, tz).select("detail_id", F.inline(changed))


def corrected_wide_orders(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The wide rows to send again: those with a corrected field."""
    differs = [~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")) for c in DIMENSION_FIELDS]
    return outdated_lines(spark, root, tz).where(F.array_contains(F.array(*differs), True)).select("after.*")


def correction_pipeline(spark: SparkSession, root: str, out_dir: str, tz: str = DEFAULT_TZ) -> str:
    """Write the corrected rows as JSON messages for the wide-order topic."""
    path = os.path.join(out_dir, "dwm_order_wide_corrections")
    O.to_json_records(corrected_wide_orders(spark, root, tz), "detail_id").write.mode("overwrite").parquet(path)
    return path
