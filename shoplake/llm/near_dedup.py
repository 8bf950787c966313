"""Group near-duplicate documents by BagMinHash, banding and exact multiset overlap."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.bagminhash import signatures
from shoplake.llm.words import chunks, mix, words
from shoplake.operators.components import connected_components
from shoplake.sources.store import saved

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 25
BAND_PLACES = 5
BLOCK = 128
FACTOR = np.uint64(0xD6E8FEB86659FD93)


def _shingles(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of texts, run hashes, text of each) for about a megabyte of texts at a time, sorted by text and hash.

    The hashes are those of all runs of ``size`` words; a shorter text is one run.
    """
    for _, data, offsets in chunks(texts):
        _, _, hashes, first = words(data, offsets)
        lengths = np.diff(first)
        runs = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
        for k in range(size):
            runs = runs * FACTOR + hashes[k: k + len(runs)]
        text = np.repeat(np.arange(len(lengths)), lengths)[: len(runs)]
        inside = np.arange(size, size + len(runs)) <= first[text + 1]
        short = np.flatnonzero((lengths > 0) & (lengths < size))
        alone = [np.bitwise_xor.reduce(mix(hashes[first[i]: first[i + 1]] + np.arange(lengths[i], dtype=np.uint64))) for i in short]
        runs = mix(np.concatenate((runs[inside], np.array(alone, np.uint64))))
        text = np.concatenate((text[inside], short))
        order = np.lexsort((runs, text))
        yield len(lengths), runs[order], text[order]


def _first_copies(runs: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Where each different run of each text begins among the sorted runs."""
    return np.flatnonzero(np.concatenate(([True], (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])))[: len(runs)])


def _band_keys(texts: pa.Array, size: int, bands: int, places: int) -> Iterator[np.ndarray | None]:
    for n, runs, text in _shingles(texts, size):
        first = _first_copies(runs, text)
        weights = np.diff(np.append(first, len(runs)))
        rows = signatures(runs[first], weights, text[first], n, bands * places).view(np.uint64).reshape(n, bands, places)
        keys = np.tile(np.arange(bands, dtype=np.uint64), (n, 1))
        for k in range(places):
            keys = mix(keys * FACTOR + rows[:, :, k])
        filled = np.bincount(text, minlength=n) > 0
        yield from (row if some else None for row, some in zip(keys.view(np.int64), filled, strict=True))


def _multisets(texts: pa.Array, size: int) -> Iterator[bytes]:
    """Each text's runs as a sorted set: the second copy of a run becomes another value, and so on."""
    for n, runs, text in _shingles(texts, size):
        first = _first_copies(runs, text)
        copy = np.arange(len(runs)) - np.repeat(first, np.diff(np.append(first, len(runs))))
        values = mix(runs + copy.astype(np.uint64) * FACTOR)
        ends = np.searchsorted(text, np.arange(n + 1))
        yield from (np.sort(values[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True))


def _overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two multisets in the form of ``_multisets``."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0.0
    common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return common / (len(a) + len(b) - common)


def _links(pairs: DataFrame, multisets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose multisets overlap by ``similarity`` or more."""
    def overlap(left: pa.Array, right: pa.Array) -> pa.Array:
        sets = ([np.frombuffer(x.as_py(), np.uint64) for x in pair] for pair in zip(left, right, strict=True))
        return pa.array((_overlap(*pair) for pair in sets), pa.float64())

    near = pairs.join(multisets.select(F.col("id").alias("a"), F.col("runs").alias("left")), "a")
    near = near.join(multisets.select(F.col("id").alias("b"), F.col("runs").alias("right")), "b")
    return near.where(F.arrow_udf(overlap, "double")("left", "right") >= similarity).select("a", "b")


def _links_between_parts(meeting: DataFrame, multisets: DataFrame, similarity: float, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that join different parts, where every document outside the part ``largest`` is compared
    with all that meet there. Documents are dealt into blocks, and each pair of blocks is a task's work."""
    blocks = meeting.groupBy("largest").agg(
        F.ceil(F.count_if(F.col("part") != F.col("largest")) / block).alias("asking"), F.ceil(F.count("id") / block).alias("asked"))
    rows = saved(meeting.join(saved(blocks, "blocks"), "largest").join(multisets, "id"), "meeting-multisets")
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    kept = ["largest", "id", "part", "runs"]
    asking = rows.where("part != largest").select(*kept, F.lit(True).alias("asks"), own("asking").alias("i"), "asked").select(
        *kept, "asks", "i", each("asked").alias("j"))
    asked = rows.select(*kept, F.lit(False).alias("asks"), "asking", own("asked").alias("j")).select(
        *kept, "asks", each("asking").alias("i"), "j")
    kind = meeting.schema["id"].dataType.simpleString()

    def compare(cell: pa.Table) -> pa.Table:
        runs = [np.frombuffer(x.as_py(), np.uint64) for x in cell.column("runs")]
        sizes, asks = np.array([len(x) for x in runs]), cell.column("asks").to_numpy()
        parts = np.unique(np.array(cell.column("part").to_pylist()), return_inverse=True)[1]
        others, pairs = np.flatnonzero(~asks), []
        for x in np.flatnonzero(asks):
            near = others[(np.minimum(sizes[others], sizes[x]) >= similarity * np.maximum(sizes[others], sizes[x])) & (parts[others] != parts[x])]
            linked: set[int] = set()  # one link to each part is enough
            for y in near:
                if parts[y] not in linked and _overlap(runs[x], runs[y]) >= similarity:
                    linked.add(parts[y])
                    pairs.append((x, y))
        ends = np.array(pairs, np.int64).reshape(-1, 2)
        return pa.table({"a": cell.column("id").take(pa.array(ends[:, 0])), "b": cell.column("id").take(pa.array(ends[:, 1]))})

    return asking.unionByName(asked).groupBy("largest", "i", "j").applyInArrow(compare, f"a {kind}, b {kind}")


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                    similarity: float = SIMILARITY, bands: int = BANDS, places: int = BAND_PLACES) -> DataFrame:
    """(``doc_id``, ``class_id``) for every document; ``class_id`` is the least id of its group.

    Documents are linked if their texts are equal or their multisets of ``size``-word
    runs overlap by ``similarity`` or more (weighted Jaccard); groups are the
    connected components. Null and empty texts form no group; a text without words is
    grouped only with equal texts. Repeated rows are each answered. An empty table
    gives no rows.

    Equal texts take part once. Candidates share one of the ``bands`` keys. Each is
    first compared with the least id and the most central document under the key; whatever is not yet
    in one group with all others under the key is then compared with those others, so
    no candidate pair between two groups is left out and large groups never become pairs.
    """
    def banded(texts: pa.Array) -> pa.Array:
        return pa.array(_band_keys(texts, size, bands, places), pa.list_(pa.int64()))

    def multiset(texts: pa.Array) -> pa.Array:
        return pa.array(_multisets(texts, size), pa.binary())

    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    exact = F.when(F.length("text") > 0, F.unhex(F.md5("text")))
    signed = saved(rows.select("id", exact.alias("exact"), F.arrow_udf(banded, "array<bigint>")("text").alias("bands")), "signed")
    first = saved(signed.where("exact IS NOT NULL").groupBy("exact").agg(F.min("id").alias("first")), "first-copies")
    distinct = signed.join(first.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    members = saved(distinct.select("id", F.explode("bands").alias("band")), "band-members")
    sizes = saved(members.groupBy("band").agg(F.count("id").alias("size")).where("size > 1"), "bands")
    members = saved(members.join(sizes, "band"), "band-members")
    # what others were copied from shares most keys with most of them
    central = saved(members.groupBy("id").agg(F.sum("size").alias("shared")), "central-documents")
    ends = members.join(central, "id").groupBy("band").agg(F.min("id").alias("low"), F.max(F.struct("shared", "id")).alias("central"))
    ends = saved(ends.select("band", "low", F.col("central.id").alias("central")), "bands")
    members = members.select("band", "id")

    pairs = members.join(ends, "band").select(F.col("id").alias("a"), F.explode(F.array("low", "central")).alias("b")).where("a != b")
    pairs = saved(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    asked = saved(members.select("id").distinct(), "candidates")
    multisets = saved(rows.join(asked, "id", "left_semi").select(
        "id", F.arrow_udf(multiset, "binary")("text").alias("runs")).dropDuplicates(["id"]), "multisets")
    links = saved(_links(pairs, multisets, similarity), "near-links")
    groups = saved(connected_components(links, "a", "b"), "groups")

    # keys with pairs not compared so far under which several groups meet
    left_over = ends.join(sizes, "band").where("size > IF(low = central, 2, 3)").select("band")
    grouped = members.join(left_over, "band").join(groups.withColumnRenamed("node", "id"), "id", "left")
    grouped = saved(grouped.select("band", "id", F.coalesce("component", "id").alias("part")), "grouped-members")
    largest = grouped.groupBy("band", "part").count().groupBy("band").agg(
        F.max_by("part", "count").alias("largest"), F.count("part").alias("parts")).where("parts > 1").select("band", "largest")
    meeting = saved(grouped.join(saved(largest, "largest-parts"), "band").select("largest", "id", "part").distinct(), "meeting-members")
    more = saved(_links_between_parts(meeting, multisets, similarity), "near-links")
    groups = saved(connected_components(links.union(more), "a", "b"), "groups")

    classes = signed.select("id", "exact").join(first, "exact", "left")
    classes = classes.withColumn("node", F.coalesce("first", "id")).join(groups, "node", "left")
    return classes.select(F.col("id").alias(doc_id), F.coalesce("component", "node").alias("class_id"))
