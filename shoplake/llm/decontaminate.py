"""Find benchmark passages in training documents with an FM-index per shard of documents.

Words that no benchmark passage uses cannot be part of a match, so a shard's
index holds only its runs of benchmark words. All phrases are searched in it at
once, located, and merged into spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.fm_index import FmIndex
from shoplake.llm.words import characters_before, chunks, words
from shoplake.sources.store import saved

WINDOW = 13
BLOCK_BYTES = 6_000_000
SPANS = "array<struct<start:bigint,end:bigint>>"
MATCHES = f"struct<n_words:bigint,n_hit:bigint,items:array<string>,words:{SPANS},spans:{SPANS}>"
ARROW_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


class Phrases:
    """The distinct word windows of a block of benchmark items, and which items have them."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        names, texts = [x[0] for x in items], pa.array([x[1] for x in items], pa.string())
        windows: dict[bytes, set[str]] = {}
        for row, data, offsets in chunks(texts):
            _, _, hashes, first = words(data, offsets)
            for i in range(len(offsets) - 1):
                own = hashes[first[i]: first[i + 1]]
                size = min(window, len(own))
                for k in range(len(own) - size + 1 if size else 0):
                    windows.setdefault(own[k: k + size].tobytes(), set()).add(names[row + i])
        self.items = [sorted(x) for x in windows.values()]
        found = [np.frombuffer(x, np.uint64) for x in windows]
        self.vocabulary = np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)
        self.lengths = np.array([len(x) for x in found], np.int64)
        self.shortest = int(self.lengths.min(initial=window))
        self.symbols = np.zeros((len(found), window), np.int64)
        for row, x in zip(self.symbols, found, strict=True):
            row[window - len(x):] = np.searchsorted(self.vocabulary, x) + 1

    def occurrences(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, index of its first word) of every occurrence within one text."""
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.vocabulary) or not len(hashes):
            return nothing
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        symbols = np.where(self.vocabulary[at] == hashes, at + 1, 0)
        # runs of benchmark words, none across two texts
        cut = np.zeros(len(symbols) + 1, bool)
        cut[first] = True
        known = symbols > 0
        starts = np.flatnonzero(known & (~np.concatenate(([False], known[:-1])) | cut[:-1]))
        ends = np.flatnonzero(known & (~np.concatenate((known[1:], [False])) | cut[1:])) + 1
        long = ends - starts >= self.shortest
        starts, sizes = starts[long], (ends - starts)[long]
        if not len(starts):
            return nothing
        # each run is followed by a separator
        total = np.concatenate(([0], np.cumsum(sizes + 1)))
        source = np.repeat(starts - total[:-1], sizes + 1) + np.arange(total[-1])
        text = symbols[np.minimum(source, len(symbols) - 1)]
        text[total[1:] - 1] = 0
        index = FmIndex(text)
        low, high = index.search(self.symbols, self.lengths)
        phrase = np.repeat(np.arange(len(low)), high - low)
        rows = np.arange(len(phrase)) + np.repeat(low - np.concatenate(([0], np.cumsum(high - low)[:-1])), high - low)
        return phrase, source[index.locate(rows)]


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    steps = np.diff(np.concatenate(([0], mask.astype(np.int8), [0])))
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def _spans(starts: np.ndarray, ends: np.ndarray) -> list[dict]:
    return [{"start": int(a), "end": int(b)} for a, b in zip(starts, ends, strict=True)]


def _match(phrases: Phrases, texts: pa.Array, before: pa.Array | None) -> Iterator[dict]:
    for row, data, offsets in chunks(texts):
        starts, ends, hashes, first = words(data, offsets)
        phrase, at = phrases.occurrences(hashes, first)
        change = np.zeros(len(starts) + 1, np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + phrases.lengths[phrase], -1)
        hit = np.cumsum(change[:-1]) > 0
        owner = np.searchsorted(first, at, "right") - 1
        names: dict[int, set[str]] = {}
        for i, k in np.unique(np.stack((owner, phrase)), axis=1).T.tolist() if len(at) else ():
            names.setdefault(i, set()).update(phrases.items[k])
        for i in range(len(offsets) - 1):
            own, items = hit[first[i]: first[i + 1]], names.get(i, set())
            earlier = before[row + i].as_py() if before is not None else None
            for span in earlier["words"] if earlier else ():
                own[span["start"]: span["end"]] = True
            a, b = _runs(own) if own.any() else (own[:0], own[:0])
            text = data[offsets[i]: offsets[i + 1]]
            yield {
                "n_words": len(own), "n_hit": int(own.sum()),
                "items": sorted(items | set(earlier["items"] if earlier else ())), "words": _spans(a, b),
                "spans": _spans(characters_before(text, starts[first[i] + a] - offsets[i]),
                                characters_before(text, ends[first[i] + b - 1] - offsets[i])) if len(a) else [],
            }


def _blocks(benchmark: DataFrame, item_id: str, text: str, size: int) -> Iterator[list[tuple[str, str]]]:
    """Benchmark items in blocks of about ``size`` bytes of text, read one partition at a time."""
    block, held = [], 0
    rows = benchmark.select(F.col(item_id).cast("string"), F.col(text)).where(
        F.col(item_id).isNotNull() & F.col(text).isNotNull())
    for name, passage in rows.toLocalIterator():
        block.append((name, passage))
        held += len(passage)
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


def find_benchmark(documents: DataFrame, text: Column, benchmark: DataFrame, item_id: str = "item_id",
                   item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES,
                   into: str = "matches") -> DataFrame:
    """``documents`` with a column ``into`` that tells which benchmark windows each text holds.

    A window is ``window`` consecutive words of an item (a shorter item is one
    window). ``into`` has the text's word count, how many words lie in any
    occurrence, the items found (as text, sorted), and the merged occurrences in
    words and in characters. Null and empty texts have no words and no matches;
    items that are null or have no words match nothing; repeated items are all named.

    The benchmark is searched in blocks of ``block_bytes`` of text, which bounds
    what a task holds; with several blocks, documents are stored between them.
    """
    found = False
    for items in _blocks(benchmark, item_id, item_text, block_bytes):
        phrases = documents.sparkSession.sparkContext.broadcast(Phrases(items, window))
        if found:
            documents = saved(documents, "decontamination")
        documents = documents.withColumn(into, _udf(phrases)(text, *[F.col(into)] * found))
        found = True
    if not found:
        phrases = documents.sparkSession.sparkContext.broadcast(Phrases([], window))
        documents = documents.withColumn(into, _udf(phrases)(text))
    return documents


def _udf(phrases):
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                      ("words", ARROW_SPANS), ("spans", ARROW_SPANS)])

    def match(*columns):
        return pa.array(_match(phrases.value, columns[0], columns[1] if len(columns) > 1 else None), kind)

    def first(texts: pa.Array) -> pa.Array:
        return match(texts)

    def again(texts: pa.Array, before: pa.Array) -> pa.Array:
        return match(texts, before)

    def apply(*columns):
        return F.arrow_udf(first if len(columns) == 1 else again, MATCHES).asNondeterministic()(*columns)

    return apply


def contaminated(matches: Column, one_in: int = 20) -> Column:
    """Whether benchmark windows cover any word of a text, and at least one in ``one_in``."""
    return (matches["n_hit"] > 0) & (one_in * matches["n_hit"] >= matches["n_words"])
