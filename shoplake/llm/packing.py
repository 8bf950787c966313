"""Pack tokenised documents into fixed-length sequences by harmonic classes.

A class holds pieces of at most ``capacity // count`` tokens and puts exactly
``count`` of them into each sequence, so a task fills its sequences on its own,
without knowing any other task's documents. Documents are cut so that nearly
all their tokens lie in pieces of just the size of their class.
"""

from __future__ import annotations

import os
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, count as count_from

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.words import BYTE_VALUES, LOWER, chunks, prefix_hashes, span_hashes

CAPACITY = 2048
END_OF_TEXT = 1
CUT_CLASSES = 16
SMALL_CLASSES = (16, 20, 25, 32, 40, 50, 64, 80, 100, 128, 256, 512, 1024, 2048)
KNOWN_WORDS = 800_000
WORDS_AT_ONCE = 5_000  # the tokenizer's own result for a word takes far more memory than its ids
PIECES = ("start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


BLANK, LETTER, SIGN = 1, 2, 3
KIND = np.zeros(256, np.uint8)
KIND[[10, 32]] = BLANK
KIND[97:123] = LETTER
KIND[[ord(x) for x in '!"#$%&()*+,-./:;<=>?@[]^_`{|}~']] = SIGN  # an apostrophe can belong to the letters after it


class WordTokenizer:
    """Token ids of whole texts for lower-casing tokenizers that split at blanks and between letters and signs.

    The tokenizer's special tokens keep their own ids where a text spells them out.
    Each distinct word is encoded once and remembered, up to ``KNOWN_WORDS`` words at
    a time. A word ends at a space or line feed, and before a sign that follows a letter.
    """

    def __init__(self, model: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.special = [x.content.encode() for x in self.tokenizer.get_added_tokens_decoder().values() if x.special]
        self.forget()

    def forget(self) -> None:
        self.known, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # hashes of words in order, and where their ids are
        self.ids, self.first = array("I"), array("q", [0])

    def _special_spans(self, text: bytes, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
        """Where special tokens stand within one text."""
        for token in self.special:
            start = text.find(token)
            while start >= 0:
                end = start + len(token)
                if np.searchsorted(offsets, start, "right") == np.searchsorted(offsets, end, "left"):
                    yield start, end
                start = text.find(token, start + 1)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, first): the ids of text ``i`` are ``first[i]`` to ``first[i + 1]``."""
        text, data = data.tobytes(), LOWER[data]
        kind = KIND[data]
        cut = np.zeros(len(data) + 1, bool)  # where a word may start or end
        cut[offsets] = True
        cut[1:-1] |= (kind[:-1] == BLANK) | (kind[1:] == BLANK) | ((kind[:-1] == LETTER) & (kind[1:] == SIGN))
        for start, end in self._special_spans(text, offsets):
            cut[start] = cut[end] = True
            cut[start + 1: end] = False
        edges = np.flatnonzero(cut)
        solid = kind[edges[:-1]] != BLANK
        starts, ends = edges[:-1][solid], edges[1:][solid]
        hashes = span_hashes(prefix_hashes(BYTE_VALUES[data]), starts, ends)
        distinct, at, word = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        before = np.searchsorted(self.known, distinct)
        new = np.flatnonzero(np.searchsorted(self.known, distinct, "right") == before)
        numbers = len(self.first) - 1 + np.arange(len(new))
        for block in batched(new.tolist(), WORDS_AT_ONCE):
            spans = [(int(starts[at[i]]), int(ends[at[i]])) for i in block]
            for x in self.tokenizer.encode_batch_fast([text[a:b].decode() for a, b in spans], add_special_tokens=False):
                self.ids.extend(x.ids)
                self.first.append(len(self.ids))
        self.known = np.insert(self.known, before[new], distinct[new])
        self.places = np.insert(self.places, before[new], numbers)
        places = self.places[np.searchsorted(self.known, distinct)][word]
        begins = np.array(self.first, np.int64)
        sizes = begins[places + 1] - begins[places]
        total = np.concatenate(([0], np.cumsum(sizes)))
        source = np.repeat(begins[places] - total[:-1], sizes) + np.arange(total[-1])
        return np.array(self.ids, np.uint32)[source], total[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def shared_tokenizer(model: str) -> WordTokenizer:
    """One tokenizer per Python worker, so later tasks start with the words of earlier ones."""
    return WordTokenizer(model)


def cut_lengths(tokens: int, capacity: int) -> Iterator[tuple[int, int]]:
    """(length, pieces per sequence) of the pieces of a document: whole sequences
    first, then the largest unit fraction of the capacity that fits, again and
    again; the last small piece stays whole."""
    for _ in range(tokens // capacity):
        yield capacity, 1
    rest = tokens % capacity
    while rest * CUT_CLASSES > capacity:
        count = -(-capacity // rest)
        count += capacity // count > rest
        yield capacity // count, count
        rest -= capacity // count
    if rest:
        yield rest, max((x for x in SMALL_CLASSES if x * rest <= capacity), default=1)


class HarmonicBins:
    """The open sequences of one task, or of one group in it: one for each class. Full ones are numbered by ``numbers``."""

    def __init__(self, capacity: int, numbers: Iterator[int]):
        self.capacity, self.numbers = capacity, numbers
        self.open: dict[int, list[dict]] = defaultdict(list)

    def add(self, count: int, piece: dict) -> list[dict]:
        """Put a piece into its class; the pieces of the sequence that it fills, if it fills one."""
        self.open[count].append(piece)
        return self._close(self.open.pop(count)) if len(self.open[count]) == count else []

    def _close(self, pieces: list[dict]) -> list[dict]:
        offset, number = 0, next(self.numbers)
        for piece in pieces:
            piece |= {"sequence_id": number, "offset": offset}
            offset += piece["length"]
        return pieces

    def rest(self) -> Iterator[dict]:
        """The pieces of sequences left open, put together by first fit, longest first."""
        bins: list[tuple[list[dict], list[int]]] = []
        for piece in sorted((p for own in self.open.values() for p in own), key=lambda p: -p["length"]):
            own, used = next((b for b in bins if b[1][0] + piece["length"] <= self.capacity), (None, None))
            if own is None:
                bins.append((own := [], used := [0]))
            own.append(piece)
            used[0] += piece["length"]
        for own, _ in bins:
            yield from self._close(own)


def pack(documents: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
         capacity: int = CAPACITY, end_id: int = END_OF_TEXT, group: str | None = None) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most ``capacity`` tokens.

    ``tokenizer`` is the JSON text of a tokenizer that treats blanks as word
    breaks. A document is its ids and then ``end_id``; ``ids`` holds a piece's
    ids as little-endian 32-bit integers. Null and empty texts are just the end
    id. Repeated rows are packed each on their own. An empty table gives no rows.
    With ``group``, the name of a text column with few values, such as a language, no
    sequence mixes documents of two groups.

    There is no shuffle: each task packs the documents that it reads, and leaves
    at most a few sequences of each group unfilled. A repeated task reads the same files and so
    gives the same sequences.
    """
    model = documents.sparkSession.sparkContext.broadcast(tokenizer)
    key = documents.select(F.col(doc_id)).schema[0].dataType.simpleString()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_tokenizer(model.value)
        numbers = count_from(TaskContext.get().partitionId() << 32)
        bins: dict[str | None, HarmonicBins] = defaultdict(lambda: HarmonicBins(capacity, numbers))
        kind = None
        for batch in batches:
            kind = batch.schema.field(0).type
            for row, data, offsets in chunks(batch.column(1)):
                ids, first = encoder.encode(data, offsets)
                names, groups = (batch.column(c).slice(row, len(offsets) - 1).to_pylist() for c in (0, 2))
                done = []
                for i, name in enumerate(names):
                    own = np.append(ids[first[i]: first[i + 1]], np.uint32(end_id)).astype("<u4")
                    start = 0
                    for length, count in cut_lengths(len(own), capacity):
                        done += bins[groups[i]].add(count, {"id": name, "start": start, "length": length, "doc_tokens": len(own),
                                                            "ids": own[start: start + length].tobytes()})
                        start += length
                yield _pieces(done, kind)
        if kind is not None:
            yield _pieces([piece for own in bins.values() for piece in own.rest()], kind)

    def _pieces(rows: list[dict], kind: pa.DataType) -> pa.RecordBatch:
        types = {"id": kind, "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(), "doc_tokens": pa.int64(),
                 "sequence_id": pa.int64(), "offset": pa.int64()}
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in types.items()], names=list(types))

    own_group = F.col(group) if group else F.lit(None)
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), own_group.cast("string").alias("group"))
    packed = rows.mapInArrow(fill, f"id {key}, {PIECES}")
    return packed.withColumnRenamed("id", doc_id)
