"""Dimension tables built from routed changes.

A dimension row is a map of column to text. Changes are applied per column in
``seq`` order: the latest change carrying a column sets it (an explicit null
too) and columns a change omits keep their value. Everything is an aggregate
over exploded (table, key, column) cells, so a frequently changed key is
combined map-side rather than gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.changes import DIMENSION_SINK
from shoplake.operators.ordering import last_so_far

DIMENSION_COLUMNS = ["sink_table", "pk", "row", "last_seq"]
HISTORY_COLUMNS = ["sink_table", "pk", "valid_from_seq", "valid_to_seq", "op", "row"]


def dimension_changes(routed: DataFrame) -> DataFrame:
    """Dimension-routed changes with their key value as text; keyless ones are skipped."""
    pk = F.try_element_at(F.col("data"), F.col("pk_column"))
    return (routed.where(F.col("sink_type") == DIMENSION_SINK)
            .withColumn("pk", pk)
            .where(F.col("pk").isNotNull())
            .select("sink_table", "pk", "seq", "op", "data"))


def _cells(changes: DataFrame) -> DataFrame:
    return changes.select("sink_table", "pk", "seq", "op",
                          F.explode("data").alias("col", "value"))


CELL_COLUMNS = ["sink_table", "pk", "col", "value", "col_seq", "col_op"]


def merge_cells(cells: DataFrame) -> DataFrame:
    """Latest value per (table, key, column): the one with the highest seq.

    Cells are (sink_table, pk, col, value, col_seq, col_op). Merging the
    current cells with a batch's new cells is the dimension upsert; merging is
    idempotent, so a replayed batch leaves the cells unchanged.
    """
    return (cells.groupBy("sink_table", "pk", "col")
            .agg(F.max_by(F.struct("value", "col_op"), "col_seq").alias("_v"), F.max("col_seq").alias("col_seq"))
            .select("sink_table", "pk", "col", F.col("_v.value").alias("value"), "col_seq",
                    F.col("_v.col_op").alias("col_op")))


def change_cells(changes: DataFrame) -> DataFrame:
    return _cells(changes).select("sink_table", "pk", "col", "value", F.col("seq").alias("col_seq"),
                                  F.col("op").alias("col_op"))


def upsert_dimensions(changes: DataFrame, remove_deleted: bool = False) -> DataFrame:
    """Current row per (sink_table, pk), with ``last_seq`` the highest seq applied.

    With ``remove_deleted`` a key whose latest change is a delete gives no row;
    otherwise a delete is applied like an update. Replaying an older change can
    never undo a newer one, since every column takes its highest-seq value.
    """
    return rows_from_cells(merge_cells(change_cells(changes)), remove_deleted)


def rows_from_cells(latest: DataFrame, remove_deleted: bool = False) -> DataFrame:
    """Dimension rows from merged cells; every change carries the key column,
    so the key cell's seq and operation are the row's latest."""
    rows = (latest.groupBy("sink_table", "pk")
            .agg(F.map_from_entries(F.collect_list(F.struct("col", "value"))).alias("row"),
                 F.max("col_seq").alias("last_seq"),
                 F.max_by("col_op", "col_seq").alias("last_op")))
    if remove_deleted:
        rows = rows.where(F.col("last_op") != "delete")
    return rows.select(*DIMENSION_COLUMNS)


HISTORY_BUCKET = 1 << 20


def _next_in_key(rows: DataFrame, keys: list[str], bucket: int) -> DataFrame:
    """Add ``next_seq``: the key's next ``seq``, by a two-level scan over seq buckets.

    Inside a (key, bucket) a ``lead`` finds the next seq; the last row of a bucket
    takes the least seq of the key's next non-empty bucket from a per-bucket
    table, whose size is bounded by the buckets, not by the rows.
    """
    b = rows.withColumn("_b", F.floor(F.col("seq") / F.lit(bucket)))
    inner = Window.partitionBy(*keys, "_b").orderBy("seq")
    b = b.withColumn("_lead", F.lead("seq").over(inner))
    firsts = b.groupBy(*keys, "_b").agg(F.min("seq").alias("_first"))
    later = Window.partitionBy(*keys).orderBy("_b")
    firsts = firsts.select(*keys, "_b", F.lead("_first").over(later).alias("_next_bucket"))
    return (b.join(firsts, [*keys, "_b"], "inner")
            .withColumn("next_seq", F.coalesce("_lead", "_next_bucket"))
            .drop("_b", "_lead", "_next_bucket"))


def dimension_history(changes: DataFrame, bucket: int = HISTORY_BUCKET) -> DataFrame:
    """Every version of every dimension row, current from ``valid_from_seq``
    until the key's next change (``valid_to_seq``, null for the current one).

    Each version's row is rebuilt per column as the latest value at or before it:
    the key's changes are crossed only with the key's own column names, then the
    last value per (key, column) is carried forward. Both scans run per seq
    bucket with a small carry table, so a key changed very often is spread over
    many tasks.
    """
    keys = ["sink_table", "pk"]
    versions = _next_in_key(changes.select("sink_table", "pk", "seq", "op").distinct(), keys, bucket)
    versions = versions.withColumnRenamed("next_seq", "valid_to_seq")
    cells = _cells(changes).select("sink_table", "pk", "col", "seq",
                                   F.struct(F.col("value").alias("v")).alias("_val"))
    names = cells.select("sink_table", "pk", "col").distinct()
    grid = (versions.select("sink_table", "pk", "seq").join(names, keys)
            .select("sink_table", "pk", "col", "seq", F.lit(None).cast("struct<v:string>").alias("_val"),
                    F.lit(1).alias("_grid")))
    events = cells.withColumn("_grid", F.lit(0))
    state = (last_so_far(events.unionByName(grid), [*keys, "col"], ["seq", "_grid"], "_val", bucket, "_cur")
             .where((F.col("_grid") == 1) & F.col("_cur").isNotNull()))
    rows = (state.groupBy("sink_table", "pk", "seq")
            .agg(F.map_from_entries(F.collect_list(F.struct("col", F.col("_cur.v")))).alias("row")))
    return (versions.join(rows, ["sink_table", "pk", "seq"], "left")
            .select("sink_table", "pk", F.col("seq").alias("valid_from_seq"), "valid_to_seq", "op", "row"))


def dimension_definitions(rules: DataFrame) -> DataFrame:
    """The tables dimension insert rules need: key, column list and options.

    Two insert rules naming one table resolve to the one with the least source table.
    """
    ins = rules.where((F.col("sink_type") == DIMENSION_SINK) & (F.col("operate_type") == "insert"))
    best = F.min_by(F.struct("pk_column", "columns", "extend"), F.col("source_table"))
    return (ins.groupBy("sink_table").agg(best.alias("_d"))
            .select("sink_table", F.col("_d.pk_column").alias("pk"),
                    F.col("_d.columns").alias("columns"), F.col("_d.extend").alias("extend")))


def dimension_view(dims: DataFrame, table: str, columns: dict[str, str]) -> DataFrame:
    """One dimension as typed-by-name columns: ``pk`` as ``id`` plus ``{out: column}``."""
    return (dims.where(F.col("sink_table") == table)
            .select(F.col("pk").alias("id"),
                    *[F.try_element_at(F.col("row"), F.lit(src)).alias(out) for out, src in columns.items()]))


def lookup_by_columns(facts: DataFrame, dim: DataFrame, on: dict[str, str], order_by: str,
                      columns: list[str], matches: str | None = None) -> DataFrame:
    """Enrich ``facts`` from the first ``dim`` row (least ``order_by``) matching all
    equality conditions ``{fact_column: dim_column}``; a miss gives nulls.
    ``matches`` names a column for the number of matching rows.

    The dimension is first reduced to one row per condition key with a partial
    aggregate, so the left join can never multiply fact rows.
    """
    keys = list(on.values())
    first = (dim.groupBy(*keys)
             .agg(F.min_by(F.struct(*columns), F.col(order_by)).alias("_first"), F.count(F.lit(1)).alias("_matches"))
             .select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_first.*", "_matches"))
    cond = None
    for fact_col, dim_col in on.items():
        c = facts[fact_col].cast("string") == first[f"_k_{dim_col}"].cast("string")
        cond = c if cond is None else cond & c
    found = facts.join(first, cond, "left").drop(*[f"_k_{k}" for k in keys])
    if matches:
        found = found.withColumn(matches, F.coalesce("_matches", F.lit(0)))
    return found.drop("_matches")
