"""How many keys are active at the same moment, without gathering a key or a moment's keys.

Each key's overlapping spans become rises and falls of one level over time. The
level is a running sum in two steps: inside each time slot, and over the slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EARLIER = (Window.unboundedPreceding, -1)


def peaks_per_slot(spans: DataFrame, key: str, slot_ms: int, shift_ms: int = 0) -> DataFrame:
    """Active keys and their peak in each time slot in which a span starts.

    ``spans`` holds ``key``, ``start`` and ``end`` in milliseconds, both ends
    included; a key is active while any of its spans lasts. Slots begin at
    multiples of ``slot_ms`` less ``shift_ms``. Returns ``slot_start``, ``active``
    (different keys active at any moment of the slot), ``peak`` (the most at one
    millisecond) and ``peak_at`` (the first such millisecond).
    """
    def slot(at):
        return F.floor((at + F.lit(shift_ms)) / F.lit(slot_ms))

    slot_start = F.col("slot") * slot_ms - shift_ms
    once = spans.groupBy(key, "start").agg(F.max("end").alias("end")).withColumn("slot", slot(F.col("start")))
    ends = once.groupBy(key, "slot").agg(F.max("end").alias("last_end"))
    carried = ends.select(key, "slot", F.max("last_end").over(
        Window.partitionBy(key).orderBy("slot").rowsBetween(*EARLIER)).alias("carried"))
    within = once.withColumn("within", F.max("end").over(Window.partitionBy(key, "slot").orderBy("start").rowsBetween(*EARLIER)))
    # A key turns active where a span starts after the end of all its earlier ones.
    turns = within.join(carried, [key, "slot"]).withColumn("before", F.greatest("within", "carried")).where(
        "before IS NULL OR start > before")

    def event(at, rise: int, fall: int, new=F.lit(0)):
        return F.struct(at.alias("at"), F.lit(rise).alias("rise"), F.lit(fall).alias("fall"), new.alias("new"))

    new_in_slot = F.coalesce(F.col("before") < slot_start, F.lit(True)).cast("int")
    rises = turns.select(F.inline(F.array_compact(F.array(
        event(F.col("start"), 1, 0, new_in_slot),
        F.when(F.col("before").isNotNull(), event(F.col("before") + 1, 0, 1))))))
    last_falls = ends.groupBy(key).agg(F.max("last_end").alias("end")).select(F.inline(F.array(event(F.col("end") + 1, 0, 1))))
    slots = ends.select("slot").distinct()
    slot_starts = slots.select(F.inline(F.array(event(slot_start, 0, 0))))
    moments = rises.unionByName(last_falls).unionByName(slot_starts).groupBy("at").agg(
        *[F.sum(c).alias(c) for c in ("rise", "fall", "new")]).withColumn("slot", slot(F.col("at")))
    change = F.col("rise") - F.col("fall")
    level = F.sum(change).over(Window.partitionBy("slot").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    per_slot = moments.withColumn("level", level).groupBy("slot").agg(
        F.max(F.struct("level", (-F.col("at")).alias("earliness"))).alias("top"), F.sum(change).alias("change"),
        F.sum("new").alias("new"), F.sum(F.when(F.col("at") == slot_start, F.col("fall")).otherwise(0)).alias("gone"))
    # One row per slot is left here, so this running sum needs no partition.
    dated = per_slot.withColumn("open", F.coalesce(F.sum("change").over(Window.orderBy("slot").rowsBetween(*EARLIER)), F.lit(0)))
    return dated.join(slots, "slot", "left_semi").select(
        slot_start.alias("slot_start"), (F.col("open") - F.col("gone") + F.col("new")).alias("active"),
        (F.col("open") + F.col("top.level")).alias("peak"), (-F.col("top.earliness")).alias("peak_at"))
