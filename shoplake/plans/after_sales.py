"""Reports that follow orders after the sale: fulfilment steps, refunds and product statistics.

They read two change topics: the shop's (``db_changes``) and the after-sales
database's (``after_sales_changes``). No routing rule is needed: each report
takes the tables it names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import jsonv as J
from shoplake.functions.localtime import DEFAULT_TZ, local_day, parse_local_ms
from shoplake.operators import applogs
from shoplake.operators import changes as C
from shoplake.operators.orders import MONEY
from shoplake.operators.recommend import recommend
from shoplake.plans.changes import parsed_changes
from shoplake.plans.log_reports import CLICK_PAGE
from shoplake.plans.logs import valid_log_rows
from shoplake.sources.store import saved
from shoplake.sources.tables import AFTER_SALES_CHANGES, DB_CHANGES

BOTH_TOPICS = (DB_CHANGES, AFTER_SALES_CHANGES)
# Order status codes as the shop writes them, with the column that takes the time of the step.
ORDER_STEPS = {"1001": "created_at", "1002": "paid_at", "1003": "cancelled_at", "1004": "shipped_at",
               "1005": "received_at"}
REFUND_DONE = "0702"
SUM = "decimal(26,2)"
REFUND_FIELDS = {"order_id": "bigint", "sku_id": "bigint", "refund_amount": MONEY, "refund_status": "string"}


def table_changes(spark: SparkSession, root: str, table: str, fields: dict[str, str],
                  topics: tuple[str, ...] = BOTH_TOPICS) -> DataFrame:
    """Valid changes of one source table: ``seq``, ``op``, ``line``, ``data_v`` and typed payload fields."""
    parts = [C.valid_changes(parsed_changes(spark, root, topic)) for topic in topics]
    rows = reduce(DataFrame.unionByName, parts).where(F.col("source_table") == table)
    value = lambda name: J.text_of(F.try_element_at("data_v", F.lit(name)))
    return rows.select("seq", "op", "line", "data_v", *[value(k).try_cast(t).alias(k) for k, t in fields.items()])


def first_inserts(spark: SparkSession, root: str, table: str, fields: dict[str, str], id_type: str = "bigint",
                  topics: tuple[str, ...] = BOTH_TOPICS) -> DataFrame:
    """One row per non-null ``id`` among a table's inserts: the one with the lowest ``seq``."""
    rows = table_changes(spark, root, table, {"id": id_type, **fields}, topics).where("op = 'insert' AND id IS NOT NULL")
    return rows.groupBy("id").agg(F.min_by(F.struct(*fields), "seq").alias("_f")).select("id", "_f.*")


def current_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Refunds as their changes leave them: each field from the last change that carries it.

    A message delivered again keeps its first place in the order, so it can't undo
    a later change. Refunds whose last change is a delete are gone.
    """
    rows = table_changes(spark, root, "order_refund_info", {"id": "bigint", **REFUND_FIELDS}).where("id IS NOT NULL")
    carried = {k: F.map_contains_key("data_v", F.lit(k)).alias(f"_has_{k}") for k in REFUND_FIELDS}
    kept = [F.struct("id", "op", *REFUND_FIELDS, *carried.values()).alias("_r")]
    once = rows.select("seq", F.sha2("line", 256).alias("_text"), *kept).groupBy("_text").agg(
        F.min_by("_r", "seq").alias("_r"), F.min("seq").alias("seq")).select("seq", "_r.*")
    latest = [F.max_by(k, F.when(F.col(f"_has_{k}"), F.col("seq"))).alias(k) for k in REFUND_FIELDS]
    return once.groupBy("id").agg(*latest, F.max_by("op", "seq").alias("_op")).where(
        F.coalesce(F.col("_op") != "delete", F.lit(True))).drop("_op")


def order_lifecycle(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """One row per order: when it reached each step, its latest step and its refunds."""
    orders = first_inserts(spark, root, "order_info", {"user_id": "bigint", "province_id": "bigint", "total_amount": MONEY})
    log = table_changes(spark, root, "order_status_log", {"order_id": "bigint", "order_status": "string", "operate_time": "string"})
    log = log.where((F.col("op") == "insert") & parse_local_ms(F.col("operate_time"), tz).isNotNull())
    steps = log.groupBy("order_id").agg(*[
        F.min(F.when(F.col("order_status") == code, F.col("operate_time"))).alias(name) for code, name in ORDER_STEPS.items()])
    refunds = current_refunds(spark, root).groupBy("order_id").agg(
        F.count("id").alias("refunds"),
        F.sum(F.when(F.col("refund_status") == REFUND_DONE, F.col("refund_amount"))).alias("refunded_amount"))
    reached = [F.when(F.col(name).isNotNull(), F.struct(F.col(name).alias("at"), F.lit(code).alias("code")))
               for code, name in ORDER_STEPS.items()]
    rows = orders.withColumnRenamed("id", "order_id").join(steps, "order_id", "left").join(refunds, "order_id", "left")
    return rows.select(
        "order_id", "user_id", "province_id", "total_amount", *ORDER_STEPS.values(),
        F.greatest(*reached)["code"].alias("status"), F.coalesce("refunds", F.lit(0)).alias("refunds"),
        F.coalesce("refunded_amount", F.lit(0)).cast(SUM).alias("refunded_amount"))


def refund_rate_by_sku(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Share of order lines refunded, per product and the week in which they were ordered."""
    lines = first_inserts(spark, root, "order_detail", {"order_id": "bigint", "sku_id": "bigint", "create_time": "string"})
    day = local_day(parse_local_ms(F.col("create_time"), tz), tz)
    lines = lines.select("order_id", "sku_id", F.trunc(day, "week").alias("week_start")).where(
        "sku_id IS NOT NULL AND week_start IS NOT NULL")
    refunded = current_refunds(spark, root).where(F.col("refund_status") == REFUND_DONE).select(
        "order_id", "sku_id", F.lit(1).alias("_refunded")).distinct()
    counts = lines.join(refunded, ["order_id", "sku_id"], "left").groupBy("week_start", "sku_id").agg(
        F.count(F.lit(1)).alias("order_lines"), F.count("_refunded").alias("refunded_lines"))
    return counts.withColumn("refund_rate", F.col("refunded_lines") / F.col("order_lines"))


def order_settlement(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each order's amount due against its payments and completed refunds, and where that leaves it.

    Orders known only by a payment or refund are included; they have nothing due.
    """
    due = first_inserts(spark, root, "order_info", {"total_amount": MONEY}).select(
        F.col("id").alias("order_id"), F.col("total_amount").alias("due"))
    payments = first_inserts(spark, root, "payment_info", {"order_id": "bigint", "total_amount": MONEY, "callback_time": "string"})
    paid = payments.where(parse_local_ms(F.col("callback_time"), tz).isNotNull()).select(
        "order_id", F.col("total_amount").alias("paid"), F.lit(1).alias("payment"))
    refunded = current_refunds(spark, root).where(F.col("refund_status") == REFUND_DONE).select(
        "order_id", F.col("refund_amount").alias("refunded"))
    entries = due.unionByName(paid, allowMissingColumns=True).unionByName(refunded, allowMissingColumns=True)
    totals = entries.where("order_id IS NOT NULL").groupBy("order_id").agg(
        F.max("due").alias("due"), F.count("payment").alias("payments"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast(SUM).alias(c) for c in ("paid", "refunded")])
    state = (F.when(F.col("due").isNull(), "no_due").when(F.col("refunded") > F.col("paid"), "over_refunded")
             .when(F.col("payments") == 0, "unpaid").when(F.col("paid") < F.col("due"), "underpaid")
             .when(F.col("paid") > F.col("due"), "overpaid").otherwise("settled"))
    return totals.withColumn("state", state)


def recommend_products(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Up to ten products for each buyer, liked by buyers of the same products and not yet bought."""
    shop = (DB_CHANGES,)
    buyers = first_inserts(spark, root, "order_info", {"user_id": "bigint"}, topics=shop).withColumnRenamed("id", "order_id")
    lines = table_changes(spark, root, "order_detail", {"order_id": "bigint", "sku_id": "bigint"}, shop).where("op = 'insert'")
    bought = lines.select("order_id", "sku_id").join(buyers, "order_id").where("user_id IS NOT NULL AND sku_id IS NOT NULL")
    return recommend(bought.select("user_id", "sku_id").distinct(), top)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share an order, with support and lift.

    Baskets hold each product once, so an order gives at most the pairs of its
    different products, all of which are asked for.
    """
    lines = table_changes(spark, root, "order_detail", {"order_id": "bigint", "sku_id": "bigint"}, (DB_CHANGES,))
    baskets = saved(lines.where("op = 'insert' AND order_id IS NOT NULL AND sku_id IS NOT NULL").select(
        "order_id", "sku_id").distinct(), "baskets")
    pairs = baskets.withColumnRenamed("sku_id", "sku_a").join(baskets.withColumnRenamed("sku_id", "sku_b"), "order_id")
    pairs = pairs.where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders_both"))
    sold = baskets.groupBy("sku_id").agg(F.count(F.lit(1)).alias("orders"))
    for side in ("a", "b"):
        pairs = pairs.join(sold.toDF(f"sku_{side}", f"orders_{side}"), f"sku_{side}")
    n = baskets.select(F.countDistinct("order_id")).scalar()
    return pairs.withColumn("_n", n.cast("double")).select(
        "sku_a", "sku_b", "orders_both", "orders_a", "orders_b", (F.col("orders_both") / F.col("_n")).alias("support"),
        (F.col("orders_both") * F.col("_n") / (F.col("orders_a") * F.col("orders_b"))).alias("lift"))


def product_stats_daily(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each product's day: impressions, views, favourites, carts, orders, payments, refunds and comments.

    Every source gives events (day, product, measures); one sum brings them together.
    """
    counts = ["impressions", "views", "favors", "carts", "order_lines", "refunds", "comments"]
    amounts = ["order_amount", "paid_amount"]

    def events(rows: DataFrame, day, sku, **measures) -> DataFrame:
        zero = {c: F.lit(0).cast("bigint") for c in counts} | {c: F.lit(0).cast(MONEY) for c in amounts}
        return rows.select(day.alias("day"), sku.alias("sku_id"), *[v.alias(k) for k, v in (zero | measures).items()])

    one, sku = F.lit(1).cast("bigint"), F.col("sku_id")
    made = local_day(parse_local_ms(F.col("create_time"), tz), tz)
    logs = valid_log_rows(spark, root, tz)
    views = logs.where(~F.col("has_start") & (F.col("page_id") == CLICK_PAGE))
    parts = [events(applogs.display_elements(logs), F.col("day"), F.col("item"), impressions=one),
             events(views, F.col("day"), F.col("page_item"), views=one)]
    for table, measure in (("favor_info", "favors"), ("cart_info", "carts"), ("comment_info", "comments"),
                           ("order_refund_info", "refunds")):
        rows = first_inserts(spark, root, table, {"sku_id": "string", "create_time": "string"}, "string")
        parts.append(events(rows, made, sku, **{measure: one}))
    lines = first_inserts(spark, root, "order_detail", {"order_id": "string", "sku_id": "string", "create_time": "string",
                                                        "split_total_amount": MONEY}, "string")
    parts.append(events(lines, made, sku, order_lines=one, order_amount=F.col("split_total_amount")))
    payments = first_inserts(spark, root, "payment_info", {"order_id": "string", "callback_time": "string"}, "string")
    paid = payments.groupBy("order_id").agg(F.min(parse_local_ms(F.col("callback_time"), tz)).alias("paid_ms"))
    parts.append(events(lines.join(paid, "order_id"), local_day(F.col("paid_ms"), tz), sku,
                        paid_amount=F.col("split_total_amount")))
    total = reduce(DataFrame.unionByName, parts).where("day IS NOT NULL AND sku_id IS NOT NULL").groupBy("day", "sku_id").agg(
        *[F.sum(c).alias(c) for c in counts], *[F.coalesce(F.sum(c), F.lit(0)).cast(SUM).alias(c) for c in amounts])
    return total.select("day", "sku_id", "impressions", "views", "favors", "carts", "order_lines", "order_amount",
                        "paid_amount", "refunds", "comments")
