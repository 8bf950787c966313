"""Corrections of wide orders against dimension rows rebuilt message by message."""

from collections import defaultdict
from datetime import date

from shoplake.operators import orders as O
from shoplake.plans import changes, corrections


def rows_before(messages, table, key, seq):
    """The dimension row that the changes before ``seq`` make, or nothing."""
    row = {}
    for at, data in messages[table, str(key)]:
        if at < seq:
            row |= data
    return row


def looked_up(messages, line, seq):
    def whole(text):
        return int(text) if text is not None else None

    user, province, sku = (rows_before(messages, table, key, seq) for table, key in (
        ("dim_user_info", line.user_id), ("dim_base_province", line.province_id), ("dim_sku_info", line.sku_id)))
    family, brand, category = (whole(sku.get(c)) for c in ("spu_id", "tm_id", "category3_id"))
    born = user.get("birthday")
    found = [*(province.get(c) for c in ("name", "area_code", "iso_code", "iso_3166_2")),
             (date.fromisoformat(O.DEFAULT_AS_OF) - date.fromisoformat(born)).days // 365 if born else None, user.get("gender"),
             sku.get("sku_name") if sku else line.sku_name, family, brand, category,
             rows_before(messages, "dim_spu_info", family, seq).get("spu_name"), rows_before(messages, "dim_base_trademark", brand, seq).get("tm_name"),
             rows_before(messages, "dim_base_category3", category, seq).get("name")]
    return [None if x is None else str(x) for x in found]


def test_corrections_equal_rebuilt_dimension_rows(spark, sf0001):
    messages = defaultdict(list)
    for r in changes.dimension_changes(spark, sf0001).orderBy("seq").collect():
        messages[r.sink_table, r.pk].append((r.seq, dict(r.data)))
    expected = {}
    for line in corrections._arrived_lines(spark, sf0001, corrections.DEFAULT_TZ).collect():
        before, after = looked_up(messages, line, line.arrival), looked_up(messages, line, 1 << 62)
        expected |= {(line.detail_id, c): (a, b) for c, a, b in zip(corrections.DIMENSION_FIELDS, before, after, strict=True) if a != b}
    got = {(r.detail_id, r.column_name): (r.old_value, r.new_value) for r in corrections.wide_order_corrections(spark, sf0001).collect()}
    assert expected and got == expected
    again = corrections.corrected_wide_orders(spark, sf0001)
    assert sorted(r.detail_id for r in again.collect()) == sorted({k for k, _ in expected})
