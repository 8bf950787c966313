import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplake.operators import orders as O

ORDER = "id bigint, create_ms bigint, province_id bigint, order_status string, user_id bigint, " \
        "total_amount decimal(16,2), activity_reduce_amount decimal(16,2), coupon_reduce_amount decimal(16,2), " \
        "original_total_amount decimal(16,2), feight_fee decimal(16,2), create_time string, create_date string"
LINE = "id bigint, order_id bigint, create_ms bigint, sku_id bigint, order_price decimal(16,2), sku_num bigint, " \
       "sku_name string, split_total_amount decimal(16,2), split_activity_amount decimal(16,2), " \
       "split_coupon_amount decimal(16,2)"


def _order(i, ms):
    return (i, ms, 2, "1001", 10, Decimal("58826.00"), Decimal("0"), Decimal("0"), Decimal("58819.00"),
            Decimal("7.00"), "t", None)


def _line(i, order_id, ms, sku=24):
    return (i, order_id, ms, sku, Decimal("11.00"), 3, "own", Decimal("33.00"), None, None)


def test_order_line_band(spark):
    o = spark.createDataFrame([_order(1, 1_000_000), _order(2, 2_000_000)], ORDER)
    d = spark.createDataFrame([_line(10, 1, 1_000_000), _line(11, 1, 1_001_000), _line(12, 3, 1_000_000),
                               _line(13, 2, 2_000_005), _line(14, 2, 1_999_994)], LINE)
    got = sorted(r.detail_id for r in O.join_order_lines(o, d).collect())
    assert got == [10, 13]


def test_payment_band(spark):
    wide = spark.createDataFrame([(7, 100, 1_000_000_000, "t")], "detail_id bigint, order_id bigint, create_ms bigint, create_time string")
    for c in O.PAYMENT_WIDE_COLUMNS[5:-1]:
        if c not in wide.columns:
            wide = wide.withColumn(c, F.lit(None).cast("string"))
    base = 1_000_000_000
    pays = spark.createDataFrame(
        [(i, 100, 5, Decimal("1.00"), "s", "t", "c", "cb", base + off) for i, off in
         enumerate([-1000, 0, 1_800_000, 1_801_000])],
        "id bigint, order_id bigint, user_id bigint, total_amount decimal(16,2), subject string, "
        "payment_type string, create_time string, callback_time string, callback_ms bigint")
    got = sorted((r.payment_id, r.user_id, r.total_amount) for r in O.join_payments(pays, wide).collect())
    assert got == [(1, 5, Decimal("1.00")), (2, 5, Decimal("1.00"))]


def test_enrichment_hits_and_misses(spark):
    # made-up orders, users and products for the test
    o = spark.createDataFrame([_order(32732, 0)], ORDER)
    d = spark.createDataFrame([_line(92970, 32732, 0, 24), _line(92971, 32732, 0, 99), _line(92972, 32732, 0, 25)], LINE)
    rows = [("dim_user_info", "10", {"id": "10", "gender": "F", "birthday": "1983-01-15"}),
            ("dim_base_province", "2", {"id": "2", "name": "own", "area_code": "120000", "iso_code": "CN-12",
                                        "iso_3166_2": "CN-TJ"}),
            ("dim_sku_info", "24", {"id": "24", "sku_name": "dim name", "spu_id": "8", "tm_id": "7", "category3_id": "803"}),
            ("dim_sku_info", "25", {"id": "25", "sku_name": None, "spu_id": "8"}),
            ("dim_spu_info", "8", {"id": "8", "spu_name": "spu"}),
            ("dim_base_trademark", "7", {"id": "7", "tm_name": "tm"}),
            ("dim_base_category3", "803", {"id": "803", "name": "cat"})]
    dims = spark.createDataFrame([(t, k, r, 1) for t, k, r in rows],
                                 "sink_table string, pk string, row map<string,string>, last_seq bigint")
    wide = {r.detail_id: r for r in O.enrich_order_wide(O.join_order_lines(o, d), dims, as_of="2021-05-07").collect()}
    hit = wide[92970]
    assert (hit.user_gender, hit.user_age, hit.province_3166_2_code, hit.spu_id, hit.tm_id, hit.category3_id,
            hit.sku_name, hit.spu_name, hit.tm_name, hit.category3_name) == (
        "F", 38, "CN-TJ", 8, 7, 803, "dim name", "spu", "tm", "cat")
    miss = wide[92971]
    assert (miss.sku_name, miss.spu_id, miss.spu_name) == ("own", None, None)
    assert wide[92972].sku_name is None


def test_age_uses_365_day_years(spark):
    df = spark.createDataFrame([(dt.date(2000, 1, 1),)], "b date")
    age = df.select(F.floor(F.datediff(F.lit("2019-12-27").cast("date"), F.col("b")) / 365).alias("a")).first().a
    assert age == 20


def test_json_records_omit_nulls_and_keep_scale(spark):
    df = spark.createDataFrame([(1, Decimal("11.00"), None)], "detail_id bigint, price decimal(16,2), name string")
    assert O.to_json_records(df, "detail_id").first().value == '{"detail_id":1,"price":11.00}'


def test_fill_from_second_row(spark):
    a = spark.createDataFrame([(1, None, "x"), (2, "s", None)], "order_id bigint, order_status string, sku_name string")
    b = spark.createDataFrame([(1, "paid", "y")], "order_id bigint, order_status string, sku_name string")
    got = sorted(tuple(r) for r in O.fill_order_wide(a, b, "order_id").collect())
    assert got == [(1, "paid", "x"), (2, "s", None)]
