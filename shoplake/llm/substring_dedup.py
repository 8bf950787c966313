"""Remove every long string that occurs more than once in a table of documents.

Strings of ``length`` bytes are compared where they can be equal: each is filed
under the least hash of the shorter strings inside it, which equal strings share.
Neighbouring strings with one file make a run. Runs whose file holds nothing else
are unique, runs with equal bytes are copies as a whole, and what is left is
settled by a Burrows-Wheeler transform over the runs of some files at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.repeated_strings import occurs_twice
from shoplake.llm.words import BYTE_VALUES, chunks, prefix_hashes, sliding_hashes, span_hashes
from shoplake.sources.store import saved

LENGTH = 400
SPREAD = 128
SHARD_BYTES = 1 << 17
BUSY_RUNS = 64
ROW = ["id", "version"]
RUN = pa.struct([("start", pa.int64()), ("strings", pa.int64()), ("file", pa.int64()), ("content", pa.int64()), ("again", pa.bool_())])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1: width - 1 + n])


def _runs(texts: pa.Array, length: int, spread: int) -> pa.Array:
    """The runs of each text: first string, number of strings, file, hash of all their bytes, and
    whether the hash that names the file comes again in the run, as in text that repeats itself."""
    found, sizes = [], [np.zeros(1, np.int64)]
    for _, data, offsets in chunks(texts):
        counts = np.zeros(len(offsets) - 1, np.int64)
        if len(data) >= length:
            sums = prefix_hashes(BYTE_VALUES[data])
            inner = sliding_hashes(sums, length - spread + 1)
            file = _least(inner, spread)
            # strings that stay within one text
            change = np.zeros(len(data) + 1, np.int64)
            fits = np.diff(offsets) >= length
            change[offsets[:-1][fits]] += 1
            change[offsets[1:][fits] - length + 1] -= 1
            inside = np.cumsum(change[: len(file)]) > 0
            fresh = np.ones(len(file), bool)
            fresh[1:] = (file[1:] != file[:-1]) | ~inside[:-1]
            fresh[offsets[:-1][fits]] = True
            starts = np.flatnonzero(fresh & inside)
            ends = np.flatnonzero(inside & np.append(fresh[1:] | ~inside[1:], True)) + 1
            # text that repeats itself can have longer runs; cut them
            parts = -(-(ends - starts) // spread)
            part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            starts = np.repeat(starts, parts) + part * spread
            ends = np.minimum(np.repeat(ends, parts), starts + spread)
            content = span_hashes(sums, starts, ends + length - 1)
            # equal strings in one run need the hash at the front of one string and at the back of another
            front = np.concatenate(([0], np.cumsum(inner[: len(file)] == file)))
            back = np.concatenate(([0], np.cumsum(inner[spread - 1:] == file)))
            once = (ends - starts == spread) & (inner[ends - 1] == file[starts])  # the same place is both
            front, back = front[ends] - front[starts], back[ends] - back[starts]
            again = (front > 0) & (back > 0) & (front + back - once > 1)
            owner = np.searchsorted(offsets, starts, "right") - 1
            counts = np.bincount(owner, minlength=len(counts))
            found.append((starts - offsets[owner], ends - starts, file[starts].view(np.int64), content.view(np.int64), again))
        sizes.append(counts)
    columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 4 + [np.zeros(0, bool)]
    rows = pa.StructArray.from_arrays([pa.array(x) for x in columns], fields=list(RUN))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), rows)


def _spans(starts: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
    """What strings of ``length`` bytes from sorted ``starts`` cover."""
    if len(starts):
        gap = np.flatnonzero(np.diff(starts) > 1)
        for a, b in zip(np.append(0, gap + 1), np.append(gap, len(starts) - 1), strict=True):
            yield int(starts[a]), int(starts[b]) + length


def _settle(runs: DataFrame, length: int) -> DataFrame:
    """Covered spans of the single runs among ``runs``, by a transform over each shard."""
    kind = runs.schema["id"].dataType.simpleString()

    def search(shard: pa.Table) -> pa.Table:
        pieces = shard.column("bytes").to_pylist()
        # byte 0 ends a run; a text's own zeros become a byte that UTF-8 never uses
        text = np.frombuffer(b"".join(x.replace(b"\0", b"\xff") + b"\0" for x in pieces), np.uint8)
        twice, at = occurs_twice(text, length), 0
        rows, spans = [], []
        for i, (piece, start, single) in enumerate(zip(pieces, shard.column("start").to_pylist(), shard.column("single").to_pylist(), strict=True)):
            if single:
                for a, b in _spans(np.flatnonzero(twice[at: at + len(piece) - length + 1]), length):
                    rows.append(i)
                    spans.append((start + a, start + b))
            at += len(piece) + 1
        return pa.table({**{c: shard.column(c).take(pa.array(rows, pa.int64())) for c in ROW},
                         "start": pa.array([x[0] for x in spans], pa.int64()), "end": pa.array([x[1] for x in spans], pa.int64())})

    # shards cost far more time than their size shows, so adaptive execution must not merge tasks
    tasks = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return runs.repartition(tasks, "shard").groupBy("shard").applyInArrow(search, f"id {kind}, version bigint, start bigint, end bigint")


def _settle_busy(runs: DataFrame, length: int) -> DataFrame:
    """The same for files with very many different runs: every string is looked up by its own hash."""
    def strings(pieces: pa.Array) -> pa.Array:
        def hashes(piece: bytes) -> np.ndarray:
            sums = prefix_hashes(BYTE_VALUES[np.frombuffer(piece, np.uint8)])
            return sliding_hashes(sums, length).view(np.int64)

        return pa.array((hashes(x.as_py()) for x in pieces), pa.list_(pa.int64()))

    runs = runs.repartition(*ROW, "start")  # the runs of one passage may lie in a few files
    own = saved(runs.select(*ROW, "start", "single", "file", F.posexplode(F.arrow_udf(strings, "array<bigint>")("bytes")).alias("at", "string")), "busy-strings")
    twice = saved(own.groupBy("file", "string").count().where("count > 1").select("file", "string"), "busy-repeats")
    start = F.col("start") + F.col("at")
    return own.where("single").join(twice, ["file", "string"]).select(*ROW, start.alias("start"), (start + length).alias("end"))


def repeated_spans(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH,
                   spread: int = SPREAD, shard_bytes: int = SHARD_BYTES, busy_runs: int = BUSY_RUNS) -> DataFrame:
    """(id, version, spans): the byte ranges of each text covered by strings that occur more than once.

    ``version`` is a hash of the text, so rows that share an id keep their own spans.
    """
    rows = documents.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    def find_runs(texts: pa.Array) -> pa.Array:
        return _runs(texts, length, spread)

    found = F.arrow_udf(find_runs, "array<struct<start:bigint,strings:bigint,file:bigint,content:bigint,again:boolean>>")
    runs = saved(rows.select(*ROW, found("text").alias("runs")).where("size(runs) > 0"), "runs").select(*ROW, F.inline("runs"))
    files = runs.groupBy("file").agg(F.count("content").alias("n"), F.min("content").alias("x"), F.max("content").alias("y"), F.max("again").alias("again"))
    files = saved(files.where("n > 1 OR again").select("file", F.expr("x != y OR again").alias("mixed")), "run-files")
    shared = saved(runs.drop("again").join(files, "file"), "shared-runs")
    covers = [*ROW, "start", (F.col("start") + F.col("strings") + (length - 1)).alias("end")]

    contents = shared.where("mixed").groupBy("file", "content").agg(
        F.count("start").alias("copies"), F.min(F.struct(*ROW, "start", "strings")).alias("one"))
    contents = saved(contents, "run-contents")
    copies = contents.where("copies > 1").select("file", "content")
    sizes = saved(contents.groupBy("file").agg(F.count("content").alias("contents")), "file-sizes")
    total = contents.agg(F.coalesce(F.sum(F.col("one.strings") + length), F.lit(0))).first()[0]
    wanted = contents.join(sizes, "file").select(
        "file", "one.*", (F.col("copies") == 1).alias("single"), (F.col("contents") > busy_runs).alias("busy"),
        F.pmod(F.xxhash64("file"), F.lit(total // shard_bytes + 1)).alias("shard"))
    content = F.substring(F.col("text").cast("binary"), (F.col("start") + 1).cast("int"), (F.col("strings") + (length - 1)).cast("int"))
    pieces = saved(rows.join(wanted, ROW).select(*ROW, "start", "single", "busy", "file", "shard", content.alias("bytes")), "run-bytes")

    spans = (shared.where("NOT mixed").select(*covers)
             .union(shared.where("mixed").join(copies, ["file", "content"]).select(*covers))
             .union(_settle(pieces.where("NOT busy"), length))
             .union(_settle_busy(pieces.where("busy"), length)))
    return spans.groupBy(*ROW).agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, **options) -> DataFrame:
    """One row per document: ``n_bytes``, the merged ``removed`` byte ranges, and the bytes ``kept``.

    Every byte covered by a ``length``-byte string that also starts anywhere else, in
    any document or the same one, is removed; overlapping occurrences count, and no
    match crosses documents. Null and empty texts have no bytes. Repeated rows are
    copies of each other. An empty table gives no rows. ``kept`` is binary, as a cut
    can fall inside a character.
    """
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for value, found in zip(texts, spans, strict=True):
            data, merged = (value.as_py() or "").encode(), []
            for span in sorted((x["start"], x["end"]) for x in found.as_py() or ()):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append(list(span))
            edges = [0, *(x for span in merged for x in span), len(data)]
            rows.append({"n_bytes": len(data), "removed": [{"start": a, "end": b} for a, b in merged],
                         "kept": b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))})
        return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())]))

    spans = saved(repeated_spans(documents, doc_id, text, length, **options), "repeated-spans")
    rows = documents.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    result = "struct<n_bytes:bigint,removed:array<struct<start:bigint,end:bigint>>,kept:binary>"
    done = rows.join(spans, ROW, "left").select("id", F.arrow_udf(cut, result).asNondeterministic()("text", "spans").alias("r"))
    return done.select(F.col("id").alias(doc_id), "r.*")


def removal_digests(cleaned: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Byte counts, the number of removed ranges, a SHA-256 of the kept bytes and the kept text, for each document.

    A character that a removed range cut through is replaced in the text by U+FFFD.
    """
    size: Column = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, x: total + x["end"] - x["start"])
    return cleaned.select(doc_id, "n_bytes", size.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
