"""Byte-level BPE against tiktoken, on texts made up for the test."""

import base64
import hashlib
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from shoplake.llm import byte_bpe, queries

PIECES = ["a", "aa", "the", "ing", " ", "  ", "\n", "\t", "'s", "1", "-", "=", "é", "Ω", "漢", "😀", "\xa0", "　", "\x1c", "\0", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ranks():
    return queries.byte_ranks()


@pytest.fixture(scope="module")
def reference(ranks):
    known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=known, special_tokens={})


def made_up_texts():
    pick = random.Random(3)
    texts = ["".join(pick.choices(PIECES, k=pick.randint(1, 60))) for _ in range(2000)]
    return [*texts, None, "", " ", texts[0], "x" * 50_000, "long words " * 60_000]


def test_ids_and_starts_equal_those_of_tiktoken(spark, ranks, reference):
    texts = made_up_texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select(
        "doc_id", "text", byte_bpe.encode(F.col("text"), ranks, spark).alias("ids"))
    rows = rows.select("*", byte_bpe.token_starts(F.col("text"), F.col("ids"), ranks, spark).alias("starts"),
                       byte_bpe.decode(F.col("ids"), ranks, spark).alias("bytes")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == reference.encode_ordinary(text)
        assert row.bytes == text.encode()
        if len(text) < 1000:
            assert row.starts == reference.decode_with_offsets(row.ids)[1]


def test_texts_cut_into_segments_keep_their_ids(monkeypatch, ranks, reference):
    monkeypatch.setattr(byte_bpe, "SEGMENT", 3)
    monkeypatch.setattr(byte_bpe, "KNOWN_BYTES", 100)
    bpe = byte_bpe.ByteBpe(ranks)
    for text in made_up_texts()[:500]:
        assert bpe.encode(text or "").tolist() == reference.encode_ordinary(text or "")


def test_lists_cut_inside_a_character_join_to_the_text(spark, ranks, reference):
    ids = reference.encode_ordinary("漢字 😀")
    rows = spark.createDataFrame([(i, [x]) for i, x in enumerate(ids)] + [(99, None), (100, [10**6, None]), (101, [])], "at int, ids array<int>")
    found = {r.at: r.b for r in rows.select("at", byte_bpe.decode(F.col("ids"), ranks, spark).alias("b")).collect()}
    assert b"".join(found[i] for i in range(len(ids))).decode() == "漢字 😀"
    assert found[99] is None and found[100] == b"" == found[101]


def test_encoded_documents(spark, reference, tmp_path):
    texts = ["One text.", "One text.", None, "naïve 漢"]
    table = spark.createDataFrame([(i, x, "ids") for i, x in enumerate(texts)], "doc_id long, text string, ids string")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    table.limit(0).write.parquet(str(tmp_path / "empty/documents.parquet"))
    for row in queries.encoded_documents(spark, str(tmp_path)).collect():
        text = texts[row.doc_id] or ""
        ids = reference.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert queries.encoded_documents(spark, str(tmp_path / "empty")).count() == 0
