"""Order jobs: wide orders, wide payments and the audits around the joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.localtime import DEFAULT_TZ
from shoplake.operators import dimensions as D
from shoplake.operators import orders as O
from shoplake.plans.changes import routed
from shoplake.plans.layers import layer
from shoplake.sources.tables import DB_CHANGES, ROUTING_RULES


def dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Current dimension rows from all dimension changes (deletes kept), as a layer."""
    def build() -> DataFrame:
        return D.upsert_dimensions(D.dimension_changes(routed(spark, root)))
    return layer(spark, root, "dimensions", (DB_CHANGES, ROUTING_RULES), build)


def facts(spark: SparkSession, root: str, tz: str = DEFAULT_TZ):
    r = routed(spark, root)
    return O.orders(r, tz), O.order_lines(r, tz), O.payments(r, tz)


def order_wide_with_time(spark: SparkSession, root: str, tz: str = DEFAULT_TZ,
                         as_of: str = O.DEFAULT_AS_OF) -> DataFrame:
    """Enriched wide orders with ``create_ms``, as a layer."""
    def build() -> DataFrame:
        o, d, _ = facts(spark, root, tz)
        return O.enrich_order_wide(O.join_order_lines(o, d), dimensions(spark, root), as_of)
    return layer(spark, root, "order_wide", (DB_CHANGES, ROUTING_RULES), build, (tz, as_of))


def build_order_wide(spark: SparkSession, root: str, tz: str = DEFAULT_TZ,
                     as_of: str = O.DEFAULT_AS_OF) -> DataFrame:
    return order_wide_with_time(spark, root, tz, as_of).select(*O.ORDER_WIDE_COLUMNS)


def wide_rows(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """One wide row per line id (repeated deliveries give identical copies)."""
    return order_wide_with_time(spark, root, tz).dropDuplicates(["detail_id"])


def valid_payments(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    _, _, p = facts(spark, root, tz)
    return p.where(F.col("callback_ms").isNotNull())


def rejected_payments(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Payments quarantined for a missing or unparseable callback time."""
    _, _, p = facts(spark, root, tz)
    return p.where(F.col("callback_ms").isNull()).select("seq", "id", "order_id", "callback_time")


def build_payment_wide(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    wide = order_wide_with_time(spark, root, tz)
    return O.join_payments(valid_payments(spark, root, tz), wide).select(*O.PAYMENT_WIDE_COLUMNS)


def export_order_wide_json(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    return O.to_json_records(build_order_wide(spark, root, tz), "detail_id")


def fill_order_wide(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Wide orders with null fields filled from each order's latest update.

    Updates carry the paid status, operate time and amounts; they are shaped
    as a wide row per order (latest update by seq) and fill what the insert-time
    row lacks, for the fields a second wide row may fill plus ``operate_time``.
    """
    r = routed(spark, root)
    updates = O.typed_facts(r, "order_info", O.ORDER_FIELDS, tz, op="update")
    latest = (updates.groupBy(F.col("id").alias("order_id"))
              .agg(F.max_by(F.struct(*[c for c in O.ORDER_FIELDS if c != "id"]), "seq").alias("_u"))
              .select("order_id", "_u.*"))
    wide = build_order_wide(spark, root, tz)
    fields = [c for c in O.FILLABLE_WIDE_FIELDS if c in latest.columns] + ["operate_time"]
    return O.fill_order_wide(wide, latest, "order_id", fields)


def unjoined_order_lines(spark: SparkSession, root: str, tz: str = DEFAULT_TZ,
                         band_ms: int = O.ORDER_JOIN_BAND_MS) -> DataFrame:
    """Lines that found no order in the join band, with the reason and the gap."""
    o, d, _ = facts(spark, root, tz)
    times = (o.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("order_id"))
             .agg(F.collect_set("create_ms").alias("_times")))
    j = d.join(times, "order_id", "left")
    diffs = F.transform(F.filter("_times", lambda x: x.isNotNull()), lambda x: F.col("create_ms") - x)
    nearest = F.aggregate(diffs, F.lit(None).cast("long"),
                          lambda acc, x: F.when(acc.isNull() | (F.abs(x) < F.abs(acc)), x).otherwise(acc))
    j = j.withColumn("_gap", nearest)
    matched = F.col("_gap").isNotNull() & (F.abs(F.col("_gap")) <= band_ms)
    reason = (F.when(F.col("_times").isNull(), F.lit("no_order"))
              .when(F.col("create_ms").isNull(), F.lit("bad_time"))
              .otherwise(F.lit("time")))
    return (j.where(~matched | F.col("create_ms").isNull())
            .select("seq", F.col("id").alias("detail_id"), "order_id", reason.alias("reason"),
                    F.when(reason == "time", F.col("_gap")).alias("gap_ms")))


def first_orders(o: DataFrame) -> DataFrame:
    """One order message per id: the least create_time, then the lowest seq."""
    order = F.struct(F.col("create_time").isNull(), F.col("create_time"), F.col("seq"))
    return (o.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.min_by(F.struct(*o.columns), order).alias("_o")).select("_o.*"))


def unpaid_orders(spark: SparkSession, root: str, tz: str = DEFAULT_TZ,
                  window_ms: int = O.PAYMENT_JOIN_LOWER_MS) -> DataFrame:
    """Orders with no payment callback within 30 minutes of creation."""
    o, _, p = facts(spark, root, tz)
    first = first_orders(o)
    pay = p.where(F.col("callback_ms").isNotNull()).select(F.col("order_id").alias("_pid"), "callback_ms")
    j = first.join(pay, first.id == pay._pid, "left")
    in_time = (F.col("callback_ms") >= F.col("create_ms")) & (F.col("callback_ms") <= F.col("create_ms") + window_ms)
    late = F.col("callback_ms") > F.col("create_ms") + window_ms
    agg = (j.groupBy("id", "user_id", "province_id", "create_time", "total_amount")
           .agg(F.max(F.coalesce(in_time, F.lit(False))).alias("_paid"),
                F.max(F.coalesce(late, F.lit(False))).alias("has_late_payment")))
    return (agg.where(~F.col("_paid"))
            .select(F.col("id").alias("order_id"), "user_id", "province_id", "create_time", "total_amount",
                    "has_late_payment"))


def order_amount_reconciliation(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Orders whose line split totals do not add up to total minus freight."""
    o, d, _ = facts(spark, root, tz)
    first = (o.where(F.col("id").isNotNull()).groupBy("id")
             .agg(F.min_by(F.struct("total_amount", "feight_fee"), "seq").alias("_o"))
             .select(F.col("id").alias("order_id"), "_o.*"))
    lines = (d.where(F.col("id").isNotNull()).groupBy("id")
             .agg(F.min_by(F.struct("order_id", "split_total_amount"), "seq").alias("_l"))
             .select("_l.*"))
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.coalesce(F.col("split_total_amount"), F.lit(0).cast(O.MONEY))).alias("_total"))
    j = first.join(per_order, "order_id", "left")
    total = F.coalesce(F.col("_total"), F.lit(0)).cast("decimal(18,2)")
    expected = (F.col("total_amount") - F.col("feight_fee")).cast("decimal(18,2)")
    out = j.select("order_id", F.coalesce(F.col("n_lines"), F.lit(0)).cast("long").alias("n_lines"),
                   total.alias("lines_total"), expected.alias("expected"))
    return (out.where((F.col("n_lines") == 0) | ~F.col("lines_total").eqNullSafe(F.col("expected")))
            .withColumn("diff", (F.col("lines_total") - F.col("expected")).cast("decimal(18,2)")))

