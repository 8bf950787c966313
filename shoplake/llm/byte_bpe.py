"""Byte-level BPE: whole texts to token ids and back, for vocabularies given as ranked byte strings.

The tokenizers library works on characters, so each byte stands for one printable
character while it merges. A text is cut where every match of the split pattern
ends, before white space that follows something else; each distinct piece is
encoded once per worker and remembered.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.words import characters_before

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
PIECE_START = re.compile(f"(?<=[^{SPACE}])[{SPACE}]")
SEGMENT = 1 << 20
KNOWN_BYTES = 1 << 26  # of remembered pieces
ENTRY_BYTES = 200  # what a piece takes besides its characters and ids


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if it is printable Latin-1, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder for one vocabulary.

    ``ranks`` is the text of a rank file: a token in base 64 and its id on each line.
    Of neighbouring tokens, those whose joined bytes have the least id are merged first.
    """

    def __init__(self, ranks: bytes, pattern: str = PATTERN):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        from tokenizers import Regex, Tokenizer, models, pre_tokenizers

        table = byte_characters()
        ids = {"".join(table[b] for b in base64.b64decode(token)): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        merges = [(x[:k], x[k:]) for x in sorted(ids, key=ids.get) for k in range(1, len(x)) if x[:k] in ids and x[k:] in ids]
        self.tokenizer = Tokenizer(models.BPE(vocab=ids, merges=merges))
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        byte_of = {c: b for b, c in enumerate(table)}
        self.tokens = [b""] * (max(ids.values(), default=-1) + 1)
        for name, i in ids.items():
            self.tokens[i] = bytes(byte_of[c] for c in name)
        self.sizes = np.array([len(x) for x in self.tokens], np.int64)
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _segments(self, text: str) -> Iterator[list[str]]:
        """The pieces of a text, about a million characters at a time."""
        start = 0
        while start < len(text):
            border = PIECE_START.search(text, start + SEGMENT)
            stop = border.start() if border else len(text)
            yield PIECE.findall(text, start, stop)
            start = stop

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        found = []
        for pieces in self._segments(text):
            new = list(set(pieces).difference(self.known))
            for piece, encoded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
                ids = np.array(encoded.ids, "<i4").tobytes()
                self.known[piece] = ids
                self.held += len(piece) + len(ids) + ENTRY_BYTES
            found.append(b"".join(map(self.known.__getitem__, pieces)))
            if self.held > KNOWN_BYTES:
                self.known, self.held = {}, 0
        return np.frombuffer(b"".join(found), "<i4")

    def starts(self, text: str, ids: np.ndarray) -> np.ndarray:
        """The character in which each token begins; tokens that share a split character share its place."""
        ends = np.cumsum(self.sizes[ids])
        data = np.frombuffer(text.encode(), np.uint8)
        return characters_before(data, ends - self.sizes[ids] + 1) - 1 if len(ids) else ends

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of ``ids``; ids that the vocabulary lacks have none."""
        try:
            return b"".join(map(self.tokens.__getitem__, ids))
        except (IndexError, TypeError):
            return b"".join(self.tokens[i] for i in ids if i is not None and 0 <= i < len(self.tokens))


@lru_cache(maxsize=2)
def shared_bpe(ranks: bytes, pattern: str) -> ByteBpe:
    """One encoder per Python worker and vocabulary, so later tasks start with the pieces of earlier ones."""
    return ByteBpe(ranks, pattern)


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)])
    values = np.concatenate([np.zeros(0, np.int32), *rows]).astype(np.int32, copy=False)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def encode(text: Column, ranks: bytes, spark: SparkSession, pattern: str = PATTERN) -> Column:
    """The token ids of each whole text.

    Special tokens in a text are ordinary text. Null and empty texts have no tokens.
    White space, unknown scripts and control characters are all kept.
    """
    model = spark.sparkContext.broadcast(ranks)

    def run(texts: pa.Array) -> pa.Array:
        bpe = shared_bpe(model.value, pattern)
        return _lists([bpe.encode(x.as_py() or "") for x in texts])

    return F.arrow_udf(run, "array<int>").asNondeterministic()(text)


def token_starts(text: Column, ids: Column, ranks: bytes, spark: SparkSession, pattern: str = PATTERN) -> Column:
    """The character of the text in which each of its tokens begins, counted from 0."""
    model = spark.sparkContext.broadcast(ranks)

    def run(texts: pa.Array, lists: pa.Array) -> pa.Array:
        bpe = shared_bpe(model.value, pattern)
        return _lists([bpe.starts(x.as_py() or "", np.array(y.as_py() or [], np.int64)) for x, y in zip(texts, lists, strict=True)])

    return F.arrow_udf(run, "array<int>")(text, ids)


def decode(ids: Column, ranks: bytes, spark: SparkSession, pattern: str = PATTERN) -> Column:
    """The bytes that each list of ids stands for; a null list gives null.

    A list that was cut inside a character gives the bytes on its side of the cut, so
    lists cut anywhere give the whole text when their bytes are joined.
    """
    model = spark.sparkContext.broadcast(ranks)

    def run(lists: pa.Array) -> pa.Array:
        bpe = shared_bpe(model.value, pattern)
        return pa.array((bpe.decode(x.values.to_pylist()) if x.is_valid else None for x in lists), pa.binary())

    return F.arrow_udf(run, "binary")(ids)
