"""Recommend products by what buyers of the same products bought."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.sources.store import saved

# Sizes of the blocks that meet in one task: purchases, and likenesses of two products.
PURCHASES = 4_000_000
LIKENESSES = 2_000_000


def product_likeness(bought: DataFrame) -> DataFrame:
    """Cosine likeness of each two products with a buyer in common, in both directions.

    ``bought`` holds each (``user_id``, ``sku_id``) once. Pairs are counted per
    buyer before the shuffle, so at most the pairs of the catalogue travel.
    """
    left, right = bought.withColumnRenamed("sku_id", "sku_a"), bought.withColumnRenamed("sku_id", "sku_b")
    both = left.join(right, "user_id").where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("both"))
    buyers = bought.groupBy("sku_id").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        both = both.join(buyers.toDF(f"sku_{side}", f"n_{side}"), f"sku_{side}")
    like = (F.col("both") / F.sqrt(F.col("n_a") * F.col("n_b"))).alias("likeness")
    one_way = both.select("sku_a", "sku_b", like)
    return one_way.unionByName(one_way.select(F.col("sku_b").alias("sku_a"), F.col("sku_a").alias("sku_b"), "likeness"))


def _best(buyers: pa.Table, likeness: pa.Table, top: int, decimals: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each buyer (``user_id``, ``skus``), the best products of a block and their scores.

    ``likeness`` holds, for a product ``sku_a``, those of the block that are like it (``skus``) and how much (``values``).
    """
    likeness = likeness.sort_by("sku_a").combine_chunks()
    skus, values = (likeness[name].combine_chunks() for name in ("skus", "values"))
    known, ends = likeness["sku_a"].to_numpy(), skus.offsets.to_numpy()
    products, place = np.unique(skus.flatten().to_numpy(), return_inverse=True)
    value, offsets = values.flatten().to_numpy(), ends - ends[0]
    scores, unit = np.zeros(len(products)), 10.0 ** decimals
    for user, bought in zip(buyers["user_id"].to_pylist(), buyers["skus"], strict=True):
        own = np.sort(bought.values.to_numpy())
        scores[:] = 0
        for row in np.searchsorted(known, own[np.isin(own, known)]):
            part = slice(offsets[row], offsets[row + 1])
            scores[place[part]] += value[part]  # a product comes once in each row
        scores[np.searchsorted(products, own[np.isin(own, products)])] = 0
        rounded = np.floor(scores * unit + 0.5)
        found = np.flatnonzero(rounded)
        if len(found) > top:
            found = found[rounded[found] >= np.partition(rounded[found], -top)[-top]]
        found = found[np.lexsort((products[found], -rounded[found]))][:top]
        yield user, products[found], rounded[found] / unit


def recommend(bought: DataFrame, top: int = 10, decimals: int = 6) -> DataFrame:
    """Each buyer's ``top`` products not yet bought: ``user_id``, ``rank``, ``sku_id``, ``score``.

    A product's score is its summed likeness to what the buyer has; equal scores
    go by the lower product id.

    Buyers and offered products are dealt into blocks. A task scores all products of
    a block for all buyers of another and passes on only the best of each buyer, so
    the scores of all buyers and products are never stored.
    """
    bought = saved(bought.select(F.col("user_id").cast("bigint"), F.col("sku_id").cast("bigint")), "bought")
    likeness = saved(product_likeness(bought), "likeness")
    buyer_blocks, product_blocks = (max(1, math.ceil(df.count() / size)) for df, size in ((bought, PURCHASES), (likeness, LIKENESSES)))

    def every(n: int, name: str):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    buyers = (bought.groupBy("user_id").agg(F.collect_list("sku_id").alias("skus"))
              .select("user_id", "skus", F.pmod(F.hash("user_id"), F.lit(buyer_blocks)).alias("buyers"), every(product_blocks, "products")))
    pair = F.struct("sku_b", "likeness")
    alike = (likeness.groupBy("sku_a", F.pmod(F.hash("sku_b"), F.lit(product_blocks)).alias("products")).agg(F.collect_list(pair).alias("pairs"))
             .select("sku_a", F.col("pairs.sku_b").alias("skus"), F.col("pairs.likeness").alias("values"), "products", every(buyer_blocks, "buyers")))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = list(_best(left, right, top, decimals)) if len(left) and len(right) else []
        users = np.repeat(np.array([r[0] for r in rows], np.int64), [len(r[1]) for r in rows])
        skus, scores = (np.concatenate([r[i] for r in rows]) if rows else np.zeros(0) for i in (1, 2))
        return pa.table({"user_id": pa.array(users), "sku_id": pa.array(skus, pa.int64()), "score": pa.array(scores, pa.float64())})

    blocks = ["buyers", "products"]
    best = buyers.groupBy(*blocks).cogroup(alike.groupBy(*blocks)).applyInArrow(score, "user_id bigint, sku_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "sku_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select("user_id", "rank", "sku_id", "score")
