"""Per-key ordered operators that never put one key's rows in one task.

A device can send a large share of all logs, so windows partitioned by the
device alone would run that device in a single task. These operators cut each
key's rows into event-time buckets and partition by (key, bucket); whatever
crosses a bucket edge is carried by a small per-bucket table or by a copy of
each row placed in the previous bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


KEY_PARTS = 32


def join_per_key(rows: DataFrame, per_key: DataFrame, keys: Sequence[str], spread_by: str,
                 parts: int = KEY_PARTS) -> DataFrame:
    """Inner join of ``rows`` with a table of one row per key, each key dealt over ``parts`` tasks.

    Rows are dealt by the hash of their ``spread_by`` column and the small row of
    each key is copied to every part, so a very busy key never lands in one task.
    """
    dealt = rows.withColumn("_key_part", F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int"))
    copies = per_key.withColumn("_key_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(copies, [*keys, "_key_part"]).drop("_key_part")


def last_so_far(rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, bucket: int,
                out: str) -> DataFrame:
    """Add ``out``: the key's last non-null ``value`` at or before each row in the given order.

    The first ``order`` column is a number and cuts each key into buckets. A scan
    inside each (key, bucket) finds most values; the rest is carried over from
    earlier buckets by a table with one row per bucket.
    """
    keys = list(keys)
    b = rows.withColumn("_b", F.floor(F.col(order[0]) / F.lit(bucket)))
    inner = Window.partitionBy(*keys, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = b.withColumn("_in", F.last(value, ignorenulls=True).over(inner))
    ends = b.groupBy(*keys, "_b").agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_end"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, "_b", F.last("_end", ignorenulls=True).over(before).alias("_carry"))
    return (b.join(carried, [*keys, "_b"])
            .withColumn(out, F.coalesce("_in", "_carry"))
            .drop("_b", "_in", "_carry"))


def next_ts_within(rows: DataFrame, keys: Sequence[str], horizon_ms: int,
                   ts: str = "ts", seq: str = "seq", out: str = "next_ts") -> DataFrame:
    """Add ``out``: the ts of the key's next row in (ts, seq) order, when that
    row is less than ``horizon_ms`` later; null when there is none that close.

    Rows are bucketed by ``floor(ts / horizon_ms)``. Each row also goes, as a
    narrow copy, to the previous bucket, so the last row of a bucket sees the
    first row of the next one; a row two buckets on is always at least the
    horizon away. One shuffle on (key, bucket), no join.
    """
    keys = list(keys)
    payload = [c for c in rows.columns if c not in keys and c not in (ts, seq)]
    bucket = F.floor(F.col(ts) / F.lit(horizon_ms))
    doubled = rows.select(*keys, ts, seq, *payload, bucket.alias("_bucket"),
                          F.explode(F.array(F.lit(0), F.lit(1))).alias("_copy"))
    doubled = doubled.select(
        *keys, ts, seq,
        *[F.when(F.col("_copy") == 0, F.col(c)).alias(c) for c in payload],
        (F.col("_bucket") - F.col("_copy")).alias("_part"), "_copy")
    w = Window.partitionBy(*keys, "_part").orderBy(F.col(ts), F.col("_copy"), F.col(seq))
    nxt = F.lead(F.col(ts)).over(w)
    return (doubled.withColumn(out, nxt)
            .where(F.col("_copy") == 0)
            .withColumn(out, F.when(F.col(out) - F.col(ts) < horizon_ms, F.col(out)))
            .drop("_part", "_copy"))


def running_count(rows: DataFrame, keys: Sequence[str], flag: str, bucket_ms: int,
                  ts: str = "ts", seq: str = "seq", out: str = "running") -> DataFrame:
    """Add ``out``: how many rows of the key up to and including this one, in
    (ts, seq) order, have ``flag`` true.

    A two-level prefix sum: a running count inside each (key, bucket) plus the
    flags of the key's earlier buckets, taken from a per-bucket table whose size
    is bounded by the number of buckets, not by the rows.
    """
    keys = list(keys)
    b = rows.withColumn("_bucket", F.floor(F.col(ts) / F.lit(bucket_ms)))
    hit = F.col(flag).cast("int")
    inner = Window.partitionBy(*keys, "_bucket").orderBy(F.col(ts), F.col(seq)) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = b.withColumn("_in", F.sum(F.coalesce(hit, F.lit(0))).over(inner))
    per_bucket = b.groupBy(*keys, "_bucket").agg(F.sum(F.coalesce(hit, F.lit(0))).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, "_bucket",
                                F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (within.join(offsets, [*keys, "_bucket"], "inner")
            .withColumn(out, (F.col("_off") + F.col("_in")).cast("long"))
            .drop("_bucket", "_in", "_off"))


def count_ahead(rows: DataFrame, keys: Sequence[str], ts: str, flag: str, lower: int, upper: int,
                out: str = "ahead") -> DataFrame:
    """Add ``out``: how many rows of the same key with ``flag`` true have a ``ts``
    in [ts + lower, ts + upper] (0 <= lower <= upper).

    Rows are bucketed by ``floor(ts / upper)``; flagged rows also go, as copies,
    to the previous bucket, so every partner of a row lies in the row's own
    (key, bucket) partition and a range-framed sum counts them without pairs.
    """
    keys = list(keys)
    width = max(upper, 1)
    bucket = F.floor(F.col(ts) / F.lit(width))
    copies = F.when(F.col(flag), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    spread = (rows.withColumn("_bucket", bucket)
              .select("*", F.explode(copies).alias("_copy"))
              .withColumn("_part", F.col("_bucket") - F.col("_copy")))
    frame = Window.partitionBy(*keys, "_part").orderBy(F.col(ts)).rangeBetween(lower, upper)
    hits = F.sum(F.when(F.col(flag), 1).otherwise(0)).over(frame)
    return (spread.withColumn(out, F.coalesce(hits, F.lit(0)).cast("long")).where(F.col("_copy") == 0)
            .drop("_bucket", "_copy", "_part"))
