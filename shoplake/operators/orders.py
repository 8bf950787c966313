"""Orders, order lines and payments: typed facts, band joins and enrichment.

Facts come from routed change payloads (text maps) and are typed with
``try_cast``, so a malformed value becomes null instead of failing the job.
Times are local 'yyyy-MM-dd HH:mm:ss' strings, turned into epoch ms at one
fixed offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.localtime import DEFAULT_TZ, parse_local_ms
from shoplake.operators.dimensions import HISTORY_BUCKET, dimension_view
from shoplake.operators.ordering import last_so_far
from shoplake.sources.store import saved

MONEY = "decimal(16,2)"
ORDER_FIELDS = {
    "id": "bigint", "province_id": "bigint", "order_status": "string", "user_id": "bigint",
    "total_amount": MONEY, "activity_reduce_amount": MONEY, "coupon_reduce_amount": MONEY,
    "original_total_amount": MONEY, "feight_fee": MONEY, "expire_time": "string",
    "create_time": "string", "operate_time": "string", "create_date": "string", "create_hour": "string",
}
LINE_FIELDS = {
    "id": "bigint", "order_id": "bigint", "sku_id": "bigint", "order_price": MONEY, "sku_num": "bigint",
    "sku_name": "string", "create_time": "string", "split_total_amount": MONEY,
    "split_activity_amount": MONEY, "split_coupon_amount": MONEY,
}
PAYMENT_FIELDS = {
    "id": "bigint", "order_id": "bigint", "user_id": "bigint", "total_amount": MONEY,
    "subject": "string", "payment_type": "string", "create_time": "string", "callback_time": "string",
}
CART_FIELDS = {"id": "bigint", "user_id": "string", "sku_id": "string", "sku_num": "bigint",
               "create_time": "string"}

ORDER_WIDE_COLUMNS = [
    "detail_id", "order_id", "sku_id", "order_price", "sku_num", "sku_name", "province_id", "order_status",
    "user_id", "total_amount", "activity_reduce_amount", "coupon_reduce_amount", "original_total_amount",
    "feight_fee", "split_feight_fee", "split_activity_amount", "split_coupon_amount", "split_total_amount",
    "expire_time", "create_time", "operate_time", "create_date", "create_hour", "province_name",
    "province_area_code", "province_iso_code", "province_3166_2_code", "user_age", "user_gender",
    "spu_id", "tm_id", "category3_id", "spu_name", "tm_name", "category3_name",
]
PAYMENT_WIDE_COLUMNS = (
    ["payment_id", "subject", "payment_type", "payment_create_time", "callback_time"]
    + [c for c in ORDER_WIDE_COLUMNS[:23] if c not in
       ("expire_time", "create_time", "operate_time", "create_date", "create_hour")]
    + ORDER_WIDE_COLUMNS[23:] + ["order_create_time"])
# Wide-order fields a second row of the same key may fill when null.
FILLABLE_WIDE_FIELDS = [
    "order_status", "create_time", "create_date", "coupon_reduce_amount", "activity_reduce_amount",
    "original_total_amount", "feight_fee", "total_amount", "user_id", "sku_id", "sku_name", "order_price",
    "sku_num", "split_activity_amount", "split_coupon_amount", "split_total_amount",
]

# Dimension tables the enrichment reads and the output name of each column it takes.
USER_DIM = ("dim_user_info", {"gender": "gender", "birthday": "birthday"})
PROVINCE_DIM = ("dim_base_province", {"name": "name", "area_code": "area_code",
                                      "iso_code": "iso_code", "iso_3166_2": "iso_3166_2"})
SKU_DIM = ("dim_sku_info", {"sku_name": "sku_name", "spu_id": "spu_id", "tm_id": "tm_id",
                            "category3_id": "category3_id"})
SPU_DIM = ("dim_spu_info", {"spu_name": "spu_name"})
TRADEMARK_DIM = ("dim_base_trademark", {"tm_name": "tm_name"})
CATEGORY3_DIM = ("dim_base_category3", {"name": "name"})

ORDER_JOIN_BAND_MS = 5
PAYMENT_JOIN_LOWER_MS = 1_800_000
DEFAULT_AS_OF = "2026-03-09"


def typed_facts(routed: DataFrame, source_table: str, fields: dict[str, str],
                tz: str = DEFAULT_TZ, op: str = "insert") -> DataFrame:
    """Payloads of one source table's routed changes as typed columns, with
    ``seq`` and ``create_ms`` (epoch ms of ``create_time``)."""
    rows = routed.where((F.col("source_table") == source_table) & (F.col("op") == op))
    cols = [F.try_element_at(F.col("data"), F.lit(k)).try_cast(t).alias(k) for k, t in fields.items()]
    out = rows.select("seq", *cols)
    if "create_time" in fields:
        out = out.withColumn("create_ms", parse_local_ms(F.col("create_time"), tz))
    return out


def orders(routed: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    return typed_facts(routed, "order_info", ORDER_FIELDS, tz)


def order_lines(routed: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    return typed_facts(routed, "order_detail", LINE_FIELDS, tz)


def payments(routed: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    p = typed_facts(routed, "payment_info", PAYMENT_FIELDS, tz)
    return p.withColumn("callback_ms", parse_local_ms(F.col("callback_time"), tz))


def carts(routed: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    return typed_facts(routed.where(F.col("sink_table") == "dwd_cart_info"), "cart_info", CART_FIELDS, tz)


def interval_join(left: DataFrame, right: DataFrame, on: Column, left_t: Column, right_t: Column,
                  lower_ms: int, upper_ms: int, how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` keeping pairs with ``right_t - left_t`` in [lower, upper]
    (inclusive). The key equality drives a hash-partitioned join and the band
    is a filter on each key's pairs; on streams the band bounds join state."""
    band = (right_t >= left_t + F.lit(lower_ms)) & (right_t <= left_t + F.lit(upper_ms))
    return left.join(right, on & band, how)


def join_order_lines(o: DataFrame, d: DataFrame, band_ms: int = ORDER_JOIN_BAND_MS) -> DataFrame:
    """Order and line pairs of one order within ``band_ms`` of each other, as wide columns."""
    oa, da = o.alias("o"), d.alias("d")
    joined = interval_join(oa, da, F.col("o.id") == F.col("d.order_id"), F.col("o.create_ms"),
                           F.col("d.create_ms"), -band_ms, band_ms)
    null = F.lit(None)
    return joined.select(
        F.col("d.id").alias("detail_id"), F.col("o.id").alias("order_id"), F.col("d.sku_id"),
        F.col("d.order_price"), F.col("d.sku_num"), F.col("d.sku_name"), F.col("o.province_id"),
        F.col("o.order_status"), F.col("o.user_id"), F.col("o.total_amount"),
        F.col("o.activity_reduce_amount"), F.col("o.coupon_reduce_amount"),
        F.col("o.original_total_amount"), F.col("o.feight_fee"),
        null.cast(MONEY).alias("split_feight_fee"), F.col("d.split_activity_amount"),
        F.col("d.split_coupon_amount"), F.col("d.split_total_amount"),
        null.cast("string").alias("expire_time"), F.col("o.create_time"),
        null.cast("string").alias("operate_time"), F.col("o.create_date"),
        null.cast("string").alias("create_hour"), F.col("o.create_ms").alias("create_ms"),
        *([F.col("d.seq").alias("line_seq"), F.col("o.seq").alias("order_seq")] if "seq" in o.columns else []))


def _lookup(df: DataFrame, dims: DataFrame, dim: tuple[str, dict], key: Column, prefix: str) -> DataFrame:
    """Left join one dimension on its key as text; a miss or a null key gives nulls."""
    table, columns = dim
    view = dimension_view(dims, table, columns)
    view = view.select(F.col("id").alias(f"{prefix}id"),
                       *[F.col(c).alias(f"{prefix}{c}") for c in columns])
    return df.join(view, key.cast("string") == F.col(f"{prefix}id"), "left")


def lookup_at_arrival(df: DataFrame, versions: DataFrame, dim: tuple[str, dict], key: Column, prefix: str) -> DataFrame:
    """Like the plain lookup, but each row sees the dimension as it was just before the row's ``arrival``.

    ``versions`` is the dimension history. Each key's versions and rows are scanned
    together in the order of their offsets, so no pairs of them are formed.
    """
    table, columns = dim
    row = F.struct(F.col("pk").alias("id"), *[F.try_element_at("row", F.lit(src)).alias(out) for out, src in columns.items()])
    held = versions.where(F.col("sink_table") == table).select("pk", F.col("valid_from_seq").alias("seq"), F.lit(1).alias("is_change"), row.alias("held"))
    facts = df.select(key.cast("string").alias("pk"), F.col("arrival").alias("seq"), F.lit(0).alias("is_change"), F.struct(*df.columns).alias("fact"))
    known = held.unionByName(facts.where("pk IS NOT NULL"), allowMissingColumns=True)
    dated = last_so_far(known, ["pk"], ["seq", "is_change"], "held", HISTORY_BUCKET, "last").where("is_change = 0")
    found = dated.select("fact", "last").unionByName(facts.where("pk IS NULL").select("fact"), allowMissingColumns=True)
    # the scan reads its input twice, so lookups that follow one another start from stored rows
    return saved(found.select("fact.*", *[F.col(f"last.{c}").alias(f"{prefix}{c}") for c in ("id", *columns)]), f"at-arrival-{table}")


def enrich_order_wide(wide: DataFrame, dims: DataFrame, as_of: str = DEFAULT_AS_OF, lookup=_lookup, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add user, province, product, product family, brand and category fields.

    Lookups read each dimension's current rows. Small dimensions are broadcast
    by adaptive execution once their size is measured; large ones (users) are
    shuffle-joined. With ``lookup_at_arrival`` and the dimension history they read
    the rows of an earlier time. ``keep`` names further columns to pass on.
    """
    w = lookup(wide, dims, USER_DIM, F.col("user_id"), "_u_")
    w = lookup(w, dims, PROVINCE_DIM, F.col("province_id"), "_p_")
    w = lookup(w, dims, SKU_DIM, F.col("sku_id"), "_s_")
    w = (w.withColumn("sku_name", F.when(F.col("_s_id").isNotNull(), F.col("_s_sku_name"))
                      .otherwise(F.col("sku_name")))
         .withColumn("spu_id", F.col("_s_spu_id").try_cast("bigint"))
         .withColumn("tm_id", F.col("_s_tm_id").try_cast("bigint"))
         .withColumn("category3_id", F.col("_s_category3_id").try_cast("bigint")))
    w = lookup(w, dims, SPU_DIM, F.col("spu_id"), "_spu_")
    w = lookup(w, dims, TRADEMARK_DIM, F.col("tm_id"), "_tm_")
    w = lookup(w, dims, CATEGORY3_DIM, F.col("category3_id"), "_c3_")
    birthday = F.try_to_date(F.col("_u_birthday"), "yyyy-MM-dd")
    age = F.floor(F.datediff(F.lit(as_of).cast("date"), birthday) / F.lit(365)).cast("int")
    return w.select(
        *[c for c in ORDER_WIDE_COLUMNS[:23]],
        F.col("_p_name").alias("province_name"), F.col("_p_area_code").alias("province_area_code"),
        F.col("_p_iso_code").alias("province_iso_code"), F.col("_p_iso_3166_2").alias("province_3166_2_code"),
        age.alias("user_age"), F.col("_u_gender").alias("user_gender"),
        "spu_id", "tm_id", "category3_id",
        F.col("_spu_spu_name").alias("spu_name"), F.col("_tm_tm_name").alias("tm_name"),
        F.col("_c3_name").alias("category3_name"),
        *([F.col("create_ms")] if "create_ms" in w.columns else []), *keep)


def join_payments(pay: DataFrame, wide: DataFrame, lower_ms: int = PAYMENT_JOIN_LOWER_MS) -> DataFrame:
    """Each payment with every wide line of its order created in
    [callback - lower_ms, callback]; the payment's order_id, user_id and total win."""
    pa, wa = pay.alias("p"), wide.alias("w")
    joined = interval_join(pa, wa, F.col("p.order_id") == F.col("w.order_id"), F.col("p.callback_ms"),
                           F.col("w.create_ms"), -lower_ms, 0)
    from_payment = {"order_id", "user_id", "total_amount"}
    wide_cols = [c for c in PAYMENT_WIDE_COLUMNS[5:-1]]
    return joined.select(
        F.col("p.id").alias("payment_id"), F.col("p.subject"), F.col("p.payment_type"),
        F.col("p.create_time").alias("payment_create_time"), F.col("p.callback_time"),
        *[(F.col(f"p.{c}") if c in from_payment else F.col(f"w.{c}")).alias(c) for c in wide_cols],
        F.col("w.create_time").alias("order_create_time"))


def to_json_records(df: DataFrame, key: str) -> DataFrame:
    """Rows as JSON objects of their non-null fields (decimals keep their scale)."""
    return df.select(key, F.to_json(F.struct(*df.columns)).alias("value"))


def fill_order_wide(wide: DataFrame, other: DataFrame, key: str,
                    fields: list[str] | None = None) -> DataFrame:
    """Fill null fields of each wide row from the row of ``other`` with the same key.

    ``other`` must hold at most one row per key. Rows without a partner are kept
    as they are.
    """
    fields = fields or FILLABLE_WIDE_FIELDS
    o = other.select(key, *[F.col(c).alias(f"_o_{c}") for c in fields if c in other.columns])
    joined = wide.join(o, key, "left")
    return joined.select(*[
        (F.coalesce(F.col(c), F.col(f"_o_{c}")).alias(c) if f"_o_{c}" in o.columns else F.col(c))
        for c in wide.columns])
