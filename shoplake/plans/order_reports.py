"""Reports on wide orders and payments: revenue, buyers, conversion and latency.

Revenue is always the sum of line ``split_total_amount``; an order's
``total_amount`` repeats on each of its lines and is never summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.localtime import DEFAULT_TZ, DAY_MS, local_day
from shoplake.operators import applogs
from shoplake.operators import dimensions as D
from shoplake.operators import orders as O
from shoplake.operators.ordering import count_ahead, last_so_far
from shoplake.plans import logs as L
from shoplake.plans.changes import dimension_changes, parsed_changes, routed
from shoplake.plans.orders import build_payment_wide, dimensions, facts, wide_rows

def _revenue():
    return F.sum("split_total_amount").alias("revenue")


def _units():
    return F.sum(F.coalesce(F.col("sku_num"), F.lit(0))).cast("long").alias("units")


def _orders():
    return F.countDistinct("order_id").alias("orders")


def _wide_with_day(spark: SparkSession, root: str, tz: str) -> DataFrame:
    return wide_rows(spark, root, tz).withColumn("day", local_day(F.col("create_ms"), tz))


def gmv_by_province_daily(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    w = _wide_with_day(spark, root, tz)
    return w.groupBy("day", "province_id").agg(
        F.max("province_name").alias("province_name"), _revenue(), _orders(),
        F.countDistinct("user_id").alias("buyers"), F.count(F.lit(1)).alias("lines"))


def sales_by_category_daily(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    w = _wide_with_day(spark, root, tz)
    return w.groupBy("day", "category3_id").agg(
        F.max("category3_name").alias("category3_name"), _revenue(), _units(), _orders())


def sales_by_trademark_daily(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    w = _wide_with_day(spark, root, tz)
    return w.groupBy("day", "tm_id").agg(F.max("tm_name").alias("tm_name"), _revenue(), _units(), _orders())


def top_skus_daily(spark: SparkSession, root: str, tz: str = DEFAULT_TZ, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue per local day (ties by sku_id)."""
    w = _wide_with_day(spark, root, tz).where(F.col("sku_id").isNotNull())
    per = w.groupBy("day", "sku_id").agg(F.min("sku_name").alias("sku_name"), _revenue(), _units())
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("revenue").desc_nulls_last(),
                                                                 F.col("sku_id").asc()))
    return (per.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
            .select("day", "rank", "sku_id", "sku_name", "revenue", "units"))


def sales_by_user_demographics(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    w = wide_rows(spark, root, tz)
    band = (F.floor(F.col("user_age") / 10) * 10).cast("int")
    return (w.withColumn("age_band", band).groupBy("user_gender", "age_band")
            .agg(_revenue(), F.countDistinct("user_id").alias("buyers"), _orders()))


def user_order_summary(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    w = wide_rows(spark, root, tz).where(F.col("user_id").isNotNull())
    return w.groupBy("user_id").agg(
        _orders(), F.count(F.lit(1)).alias("lines"), _units(), _revenue(),
        F.min("create_time").alias("first_order_time"), F.max("create_time").alias("last_order_time"),
        F.countDistinct("sku_id").alias("distinct_skus"))


def payment_conversion_by_province(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    w = _wide_with_day(spark, root, tz)
    paid = build_payment_wide(spark, root, tz).select("order_id").distinct().withColumn("_paid", F.lit(True))
    j = w.join(paid, "order_id", "left").withColumn("_paid", F.coalesce(F.col("_paid"), F.lit(False)))
    agg = j.groupBy("day", "province_id").agg(
        _orders(),
        F.countDistinct(F.when(F.col("_paid"), F.col("order_id"))).alias("paid_orders"),
        F.coalesce(F.sum(F.when(F.col("_paid"), F.col("split_total_amount"))),
                   F.lit(0).cast("decimal(26,2)")).alias("paid_revenue"))
    return agg.select("day", "province_id", "orders", "paid_orders",
                      (F.col("paid_orders") / F.col("orders")).cast("double").alias("paid_share"),
                      "paid_revenue")


def _all_null(*cols: str):
    out = F.lit(True)
    for c in cols:
        out = out & F.col(c).isNull()
    return out


def dimension_lookup_misses(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Lines per day whose lookups found nothing, per dimension."""
    w = _wide_with_day(spark, root, tz)
    misses = {
        "user": F.col("user_id").isNotNull() & _all_null("user_gender", "user_age"),
        "province": F.col("province_id").isNotNull() & _all_null(
            "province_name", "province_area_code", "province_iso_code", "province_3166_2_code"),
        "sku": F.col("sku_id").isNotNull() & _all_null("spu_id", "tm_id", "category3_id"),
        "spu": F.col("spu_id").isNotNull() & F.col("spu_name").isNull(),
        "trademark": F.col("tm_id").isNotNull() & F.col("tm_name").isNull(),
        "category": F.col("category3_id").isNotNull() & F.col("category3_name").isNull(),
    }
    pairs = F.array(*[F.struct(F.lit(k).alias("dimension"), v.cast("long").alias("miss"))
                      for k, v in misses.items()])
    return (w.select("day", F.explode(pairs).alias("_m"))
            .groupBy("day", F.col("_m.dimension").alias("dimension"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("_m.miss").alias("misses")))


def payment_latency_stats(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Order creation to payment callback, per callback day and payment type."""
    o, _, p = facts(spark, root, tz)
    first = (o.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("order_id"))
             .agg(F.min_by("create_ms", "seq").alias("order_ms")))
    j = p.where(F.col("callback_ms").isNotNull()).join(first, "order_id", "inner")
    lat = F.floor((F.col("callback_ms") - F.col("order_ms")) / 1000).cast("long")
    j = j.withColumn("latency_s", lat).withColumn("day", local_day(F.col("callback_ms"), tz))
    return j.groupBy("day", "payment_type").agg(
        F.count(F.lit(1)).alias("payments"), F.avg("latency_s").alias("avg_latency_s"),
        F.max("latency_s").alias("max_latency_s"),
        F.sum((F.col("latency_s") > 1800).cast("long")).alias("over_30min"),
        F.sum((F.col("latency_s") < 0).cast("long")).alias("negative"))


def cart_to_order_conversion(spark: SparkSession, root: str, tz: str = DEFAULT_TZ,
                             horizon_days: int = 3) -> DataFrame:
    """Cart additions followed by an order line of the same product by the same
    user within ``horizon_days``; a range-framed count per (user, product, time
    bucket) finds the purchases ahead of each cart, so no cart-purchase pairs are
    built and one busy user is spread over many tasks."""
    r = routed(spark, root)
    o, d, _ = facts(spark, root, tz)
    carts = O.carts(r, tz)
    order_user = (o.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("order_id"))
                  .agg(F.min_by("user_id", "seq").alias("user_id")))
    buys = (d.join(order_user, "order_id", "inner")
            .where(F.col("user_id").isNotNull() & F.col("sku_id").isNotNull() & F.col("create_ms").isNotNull())
            .select(F.col("user_id").cast("string").alias("u"), F.col("sku_id").cast("string").alias("s"),
                    F.col("create_ms").alias("t"), F.lit(1).alias("_buy"), F.lit(None).cast("long").alias("_cart")))
    cart_rows = carts.select(F.col("user_id").alias("u"), F.col("sku_id").alias("s"), F.col("create_ms").alias("t"),
                             F.lit(0).alias("_buy"), F.col("seq").alias("_cart"))
    matchable = cart_rows.where(F.col("u").isNotNull() & F.col("s").isNotNull() & F.col("t").isNotNull())
    merged = matchable.unionByName(buys).withColumn("_is_buy", F.col("_buy") == 1)
    flagged = (count_ahead(merged, ["u", "s"], "t", "_is_buy", 0, horizon_days * DAY_MS, out="_ahead")
               .where(F.col("_cart").isNotNull()).select("_cart", (F.col("_ahead") > 0).alias("converted")))
    all_carts = carts.select(F.col("seq").alias("_cart"), local_day(F.col("create_ms"), tz).alias("day"))
    j = all_carts.join(flagged, "_cart", "left")
    agg = j.groupBy("day").agg(F.count(F.lit(1)).alias("carts"),
                               F.sum(F.coalesce(F.col("converted"), F.lit(False)).cast("long")).alias("converted"))
    return agg.withColumn("rate", (F.col("converted") / F.col("carts")).cast("double"))


def sku_view_to_purchase(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Detail-page viewers against buyers per product and local day."""
    pages = L.page_views(spark, root, tz)
    views = (pages.where((F.col("page_id") == "good_detail") & F.col("page_item").isNotNull())
             .select("day", F.col("page_item").alias("sku_id"), "mid",
                     F.when(F.col("uid") != "", F.col("uid")).alias("uid")))
    buys = (_wide_with_day(spark, root, tz).where(F.col("sku_id").isNotNull())
            .select("day", F.col("sku_id").cast("string").alias("sku_id"),
                    F.col("user_id").cast("string").alias("buyer")))
    view_agg = views.groupBy("day", "sku_id").agg(F.countDistinct("mid").alias("viewers"),
                                                   F.countDistinct("uid").alias("logged_viewers"))
    buy_agg = buys.groupBy("day", "sku_id").agg(F.countDistinct("buyer").alias("buyers"))
    both = (buys.where(F.col("buyer").isNotNull()).select("day", "sku_id", "buyer").distinct()
            .join(views.where(F.col("uid").isNotNull()).select("day", "sku_id", F.col("uid").alias("buyer")).distinct(),
                  ["day", "sku_id", "buyer"], "inner")
            .groupBy("day", "sku_id").agg(F.count(F.lit(1)).alias("viewer_buyers")))
    keys = ["day", "sku_id"]
    out = view_agg.join(buy_agg, keys, "full").join(both, keys, "left")
    return out.select("day", "sku_id",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("viewers", "logged_viewers", "buyers", "viewer_buyers")])


def visits_to_orders_daily(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Logged-in visitors against buyers per local day."""
    logs = L.valid_log_rows(spark, root, tz)
    visitors = logs.where(F.col("uid") != "").select("day", F.col("uid").alias("u")).distinct()
    buyers = (_wide_with_day(spark, root, tz).where(F.col("user_id").isNotNull())
              .select("day", F.col("user_id").cast("string").alias("u")).distinct())
    tagged = (visitors.withColumn("_v", F.lit(1)).unionByName(buyers.withColumn("_v", F.lit(2))))
    per_user = tagged.groupBy("day", "u").agg(F.bit_or("_v").alias("_m"))
    agg = per_user.groupBy("day").agg(
        F.sum((F.col("_m").bitwiseAND(1) > 0).cast("long")).alias("visitors"),
        F.sum((F.col("_m").bitwiseAND(2) > 0).cast("long")).alias("buyers"),
        F.sum((F.col("_m") == 3).cast("long")).alias("visiting_buyers"))
    return agg.withColumn("conversion", F.when(F.col("visitors") > 0,
                                               (F.col("visiting_buyers") / F.col("visitors")).cast("double")))


def visitor_region_names(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Daily page views and visitors per region code, named by the province with
    that area code (lowest id when several)."""
    from shoplake.operators import changes as C
    from shoplake.functions import jsonv as J
    valid = C.valid_changes(parsed_changes(spark, root)).where(F.col("source_table") == "base_province")
    cells = valid.select("seq", F.explode(J.text_map(F.col("data_v"))).alias("col", "value"),
                         J.text_of(F.col("data_v")["id"]).alias("pid"))
    latest = (cells.where(F.col("pid").isNotNull()).groupBy("pid", "col")
              .agg(F.max_by("value", "seq").alias("value")))
    prov = (latest.groupBy("pid").agg(F.map_from_entries(F.collect_list(F.struct("col", "value"))).alias("row"))
            .select(F.col("pid").try_cast("bigint").alias("province_id"),
                    F.try_element_at("row", F.lit("name")).alias("province_name"),
                    F.try_element_at("row", F.lit("area_code")).alias("area_code")))
    by_code = (prov.where(F.col("area_code").isNotNull()).groupBy("area_code")
               .agg(F.min_by(F.struct("province_id", "province_name"), "province_id").alias("_p"))
               .select("area_code", "_p.*"))
    pages = L.page_views(spark, root, tz)
    agg = pages.groupBy("day", "ar").agg(F.count(F.lit(1)).alias("pv"), F.countDistinct("mid").alias("uv"))
    return (agg.join(by_code, agg.ar == by_code.area_code, "left")
            .select("day", "ar", "pv", "uv", "province_id", "province_name"))


def _sales(rows: DataFrame, group: str) -> DataFrame:
    revenue = F.coalesce(F.sum("split_total_amount"), F.lit(0)).cast("decimal(26,2)").alias("revenue")
    return rows.groupBy("day", group).agg(revenue, _orders(), F.countDistinct("user_id").alias("buyers"))


def revenue_by_channel(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Daily revenue per app channel; an order counts for the channel of its buyer's last log before it."""
    wide = _wide_with_day(spark, root, tz).select("day", "order_id", "user_id", "split_total_amount", "create_ms")
    sale = F.struct("day", "order_id", "user_id", "split_total_amount")
    logs = L.valid_log_rows(spark, root, tz).where("uid IS NOT NULL").select(
        F.col("uid").alias("buyer"), "ts", F.lit(0).alias("is_sale"), "seq", F.struct("ch").alias("channel"))
    sales = wide.select(F.col("user_id").cast("string").alias("buyer"), F.col("create_ms").alias("ts"),
                        F.lit(1).alias("is_sale"), F.lit(0).cast("bigint").alias("seq"), sale.alias("sale"))
    known = logs.unionByName(sales.where("buyer IS NOT NULL"), allowMissingColumns=True)
    credited = last_so_far(known, ["buyer"], ["ts", "is_sale", "seq"], "channel", DAY_MS, "last").where("is_sale = 1")
    nobody = sales.where("buyer IS NULL").select("sale.*", F.lit(None).cast("string").alias("ch"))
    return _sales(credited.select("sale.*", "last.ch").unionByName(nobody), "ch").select("day", "ch", "orders", "buyers", "revenue")


def sales_by_user_level_at_order(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Daily revenue per loyalty level that the buyer held when the order message arrived."""
    orders, _, _ = facts(spark, root, tz)
    arrivals = orders.where("id IS NOT NULL").groupBy(F.col("id").alias("order_id")).agg(F.min("seq").alias("seq"))
    wide = _wide_with_day(spark, root, tz).select("day", "order_id", "user_id", "split_total_amount").join(arrivals, "order_id")
    sale = F.struct("day", "order_id", "user_id", "split_total_amount")
    sales = wide.select(F.col("user_id").cast("string").alias("pk"), "seq", F.lit(0).alias("is_change"), sale.alias("sale"))
    levels = dimension_changes(spark, root).where(
        (F.col("sink_table") == O.USER_DIM[0]) & F.map_contains_key("data", F.lit("user_level"))).select(
        "pk", "seq", F.lit(1).alias("is_change"), F.struct(F.col("data")["user_level"].alias("user_level")).alias("held"))
    known = levels.unionByName(sales.where("pk IS NOT NULL"), allowMissingColumns=True)
    dated = last_so_far(known, ["pk"], ["seq", "is_change"], "held", D.HISTORY_BUCKET, "last").where("is_change = 0")
    nobody = sales.where("pk IS NULL").select("sale.*", F.lit(None).cast("string").alias("user_level"))
    return _sales(dated.select("sale.*", "last.user_level").unionByName(nobody), "user_level")


def sales_by_placement(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Displays and sales per placement; a line counts for the placement that last showed its product to its buyer."""
    place = ["display_type", "pos_id"]
    displays = applogs.display_elements(L.valid_log_rows(spark, root, tz))
    shown = displays.where("uid IS NOT NULL AND item IS NOT NULL").select(
        F.col("uid").alias("buyer"), "item", "ts", F.lit(0).alias("is_sale"), "seq", "pos", F.struct(*place).alias("placement"))
    sale = F.struct("order_id", "split_total_amount").alias("sale")
    sales = wide_rows(spark, root, tz).select(
        F.col("user_id").cast("string").alias("buyer"), F.col("sku_id").cast("string").alias("item"), F.col("create_ms").alias("ts"),
        F.lit(1).alias("is_sale"), F.lit(0).cast("bigint").alias("seq"), F.lit(0).alias("pos"), sale)
    known = shown.unionByName(sales.where("buyer IS NOT NULL AND item IS NOT NULL"), allowMissingColumns=True)
    credited = last_so_far(known, ["buyer", "item"], ["ts", "is_sale", "seq", "pos"], "placement", DAY_MS, "last").where("is_sale = 1")
    nobody = sales.where("buyer IS NULL OR item IS NULL").select("sale.*", *[F.lit(None).cast("string").alias(c) for c in place])
    sold = credited.select("sale.*", "last.*").unionByName(nobody).groupBy(*place).agg(
        F.count(F.lit(1)).alias("order_lines"), _orders(), F.sum("split_total_amount").alias("revenue"))
    seen = displays.groupBy(*place).agg(F.count(F.lit(1)).alias("displays"))
    measures = {"displays": "bigint", "order_lines": "bigint", "orders": "bigint", "revenue": "decimal(26,2)"}
    return seen.unionByName(sold, allowMissingColumns=True).groupBy(*place).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in measures.items()])


def product_family_cover(spark: SparkSession, root: str) -> DataFrame:
    """The first product of each product family that has its family, brand and category, and how many have."""
    dims = dimensions(spark, root)
    family = D.dimension_view(dims, O.SPU_DIM[0], {"spu_name": "spu_name", "tm_id": "tm_id", "category3_id": "category3_id"})
    product = D.dimension_view(dims, O.SKU_DIM[0], O.SKU_DIM[1]).withColumnRenamed("id", "sku_id")
    family = family.withColumnRenamed("id", "family_id").withColumnRenamed("tm_id", "family_tm").withColumnRenamed("category3_id", "family_category")
    found = D.lookup_by_columns(family, product, {"family_id": "spu_id", "family_tm": "tm_id", "family_category": "category3_id"},
                                "sku_id", ["sku_id", "sku_name"], matches="matches")
    return found.select(F.col("family_id").alias("spu_id"), "spu_name", "sku_id", "sku_name", "matches")
