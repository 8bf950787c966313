"""Deduplication, decontamination and packing against brute-force versions, on small made-up texts."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm.bagminhash import signatures
from shoplake.llm.decontaminate import contaminated, find_benchmark
from shoplake.llm.near_dedup import near_duplicates
from shoplake.llm.packing import pack
from shoplake.llm.queries import repeated_passages, word_tokenizer
from shoplake.llm.substring_dedup import remove_repeats
from shoplake.operators.components import connected_components

WORD = re.compile(r"[0-9a-zA-Z\x80-\U0010ffff]+")


def made_up_texts(n, seed=0):
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choices("abcdeé", k=pick.randint(2, 6))) for _ in range(400)]
    texts = [" ".join(pick.choices(vocabulary, k=pick.randint(40, 160))) for _ in range(n)]
    for i in range(0, n, 4):  # edited copies, and passages put into other texts
        words = texts[i].split()
        words[pick.randrange(len(words))] = "edited"
        texts[i + 1] = " ".join(words)
        texts[i + 2] = texts[i + 2] + "\n" + texts[i][: pick.randint(100, 300)]
    return texts + [None, "", "!?", "!?", "a b", "A b", texts[0], "line again. " * 40]


def test_signatures_estimate_weighted_jaccard():
    rng = np.random.default_rng(0)
    elements, a = rng.integers(0, 2**63, 200).astype(np.uint64), rng.integers(1, 9, 200)
    b = np.where(rng.random(200) < 0.7, a, rng.integers(1, 9, 200))
    both, text = np.concatenate((a, b)), np.repeat([0, 1], 200)
    pairs = [signatures(np.tile(elements ^ np.uint64(s), 2), both, text, 3, 256) for s in range(40)]
    equal = [np.mean(x == y) for x, y, _ in pairs]
    assert (pairs[0][1] == signatures(elements, b, text[:200], 1, 256)[0]).all() and np.isinf(pairs[0][2]).all()
    assert abs(np.mean(equal) - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.02


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 200)] + [(1000, i) for i in range(1001, 1100)] + [(5, 5), (7, None)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a int, b int"), "a", "b").collect()}
    assert got == {i: 0 for i in range(201)} | {i: 1000 for i in range(1000, 1100)}


def test_near_duplicates_equal_brute_force(spark):
    texts = made_up_texts(60)
    got = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append(Counter(tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))) if words else Counter())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = sum((sets[i] & sets[j]).values())
            near = common and common >= 0.8 * (sum(sets[i].values()) + sum(sets[j].values()) - common)
            if near or (texts[i] and texts[i] == texts[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert got == dict(enumerate(group))


@pytest.mark.parametrize("busy_runs", [64, 1])
def test_repeats_equal_brute_force(spark, busy_runs):
    texts, length = made_up_texts(24, 3), 60
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r for r in remove_repeats(rows, length=length, spread=20, busy_runs=busy_runs).collect()}
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i: i + length] for d in data for i in range(len(d) - length + 1))
    for i, d in enumerate(data):
        covered = {k for s in range(len(d) - length + 1) if counts[d[s: s + length]] > 1 for k in range(s, s + length)}
        assert got[i].kept == bytes(x for k, x in enumerate(d) if k not in covered)
        assert sum(r.end - r.start for r in got[i].removed) == len(covered)


def test_repeated_passages_of_a_folder(spark, tmp_path):
    shared = "é" + "".join(random.Random(8).choices("abcdefgh ", k=600))
    texts = ["one " + shared + " end", shared + "two", None, "", "a text of its own", "ab" * 20_000]
    spark.createDataFrame([(i, x, b"") for i, x in enumerate(texts)], "doc_id long, text string, kept binary").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "none/documents.parquet"))
    got = {r.doc_id: r for r in repeated_passages(spark, str(tmp_path)).collect()}
    assert [got[i].text for i in range(6)] == ["one  end", "two", "", "", "a text of its own", ""]
    assert [(got[i].n_bytes, got[i].n_removed, got[i].n_spans) for i in range(6)] == [
        (610, 602, 1), (605, 602, 1), (0, 0, 0), (0, 0, 0), (17, 0, 0), (40_000, 40_000, 1)]
    assert got[1].kept_sha256 == hashlib.sha256(b"two").hexdigest()
    assert repeated_passages(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("block_bytes", [10**6, 50])
def test_benchmark_words_equal_brute_force(spark, block_bytes):
    texts = made_up_texts(24, 5)
    items = [(1, texts[3][:200]), (2, texts[0][50:150]), (3, "A b"), (4, None), (5, ""), (3, "A b"), (None, texts[1])]
    found = find_benchmark(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), F.col("text"),
                           spark.createDataFrame(items, "item_id int, text string"), block_bytes=block_bytes)
    for r in found.select("*", contaminated(F.col("matches")).alias("bad")).collect():
        words, hit, names = WORD.findall((r.text or "").lower()), set(), set()
        for name, text in items:
            item = WORD.findall((text or "").lower()) if name else []
            size = min(13, len(item))
            for k in range(len(item) - size + 1 if item else 0):
                for s in range(len(words) - size + 1):
                    if words[s: s + size] == item[k: k + size]:
                        hit |= set(range(s, s + size))
                        names.add(str(name))
        assert (r.matches.n_words, r.matches.n_hit, r.matches["items"]) == (len(words), len(hit), sorted(names))
        assert r.bad == (len(hit) > 0 and 20 * len(hit) >= len(words))
        assert sum(len(WORD.findall(r.text[s.start: s.end])) for s in r.matches.spans) == len(hit)


def test_packed_pieces_hold_every_token_once(spark):
    texts = [*made_up_texts(20, 7), "Don't STOP. (it's) 3.14 “x”… \t tab" * 300, "x" * 3000,
             # control strings of the tokenizer, made up for the test
             "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|>.", "<|endof", "text|>", "<|endoftext|>"]
    packed = pack(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3), word_tokenizer(os.environ["TOKENIZER_DIR"])).collect()
    tokenizer = Tokenizer.from_str(word_tokenizer())
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted((r.start, r.length, bytes(r.ids)) for r in packed if r.doc_id == i)
        assert b"".join(p[2] for p in pieces) == np.array(ids, "<u4").tobytes() and zlib.crc32(pieces[0][2])
        assert [p[0] for p in pieces] == [sum(q[1] for q in pieces[:k]) for k in range(len(pieces))]
    for sequence in {r.sequence_id for r in packed}:
        own = sorted((r.offset, r.length) for r in packed if r.sequence_id == sequence)
        assert [o for o, _ in own] == [sum(x[1] for x in own[:k]) for k in range(len(own))] and sum(x[1] for x in own) <= 2048
