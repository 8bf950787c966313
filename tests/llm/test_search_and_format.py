"""Top-k search, chat formatting, licences and secrets on small rows made up for these tests."""

import hashlib
import random
import re
import string
import time
from importlib.resources import files

import numpy as np
from pyspark.sql import functions as F

from shoplake.llm.chat_format import PART, conversation_digests, format_conversations, read_turns
from shoplake.llm.license_scan import scan_licenses
from shoplake.llm.license_texts import LICENSES
from shoplake.llm.secret_scan import find_secrets, redact, secret_spans
from shoplake.llm.topk_search import nearest_embeddings, top_k


def test_top_k_equals_brute_force_over_many_blocks(spark):
    rng = np.random.default_rng(0)
    table = {i: rng.integers(-3, 4, 6).tolist() for i in range(300)}  # small values, so many ties
    table[7] = [0] * 6
    vectors = spark.createDataFrame(list(table.items()), "id bigint, vector array<bigint>")
    got = {(r.query_id, r["rank"]): (r.id, r.score) for r in top_k(vectors, vectors.where("id % 7 = 0"), 5, 40, 9).collect()}
    for q in range(0, 300, 7):
        best = sorted((-int(np.dot(table[q], v)), i) for i, v in table.items() if i != q)[:5]
        assert [got[q, n + 1] for n in range(5)] == [(i, -s) for s, i in best]


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.5]), (1, [0.5, 1.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (0, [1.0, 0.5])]
    found = nearest_embeddings(spark.createDataFrame(rows, "vec_id int, embedding array<float>")).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 1024 * 512 * 2)]
    assert nearest_embeddings(spark.createDataFrame([], "vec_id int, embedding array<float>")).count() == 0


def test_conversations_read_back_exactly(spark):
    # made-up turns, full of the template's own control strings
    rows = [(1, 0, "system", "be [/SYS] brief"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", r"<\/s> </s> <\\s>"),
            (1, 2, "assistant", r"<\/s> </s> <\\s>"), (2, None, None, None), (2, 1, "tool]", "[/TURN]<image>"), (2, 2, "assistant", "é𝄞<"), (3, 0, "user", "")]
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()}
    for conv in (1, 2, 3):
        turns = sorted((t is not None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv)
        loss = "".join(x for _, _, r, x in turns if r == "assistant")
        assert got[conv].n_turns == len(turns) and got[conv].loss_chars == len(loss)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, _, r, x in turns).encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_attachments_keep_their_order(spark):
    parts = [("text", "see <image>", None, None, None, None, None), ("image", None, "a.png", 56, 29, None, None),
             ("audio", None, "b.wav", None, None, 2.0, None), ("document", None, "c.pdf", None, None, None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id int, turn int, role string, parts array<{PART}>")
    row = format_conversations(turns).select("*", read_turns(F.col("formatted")).alias("turns")).first()
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 4), ("audio", "b.wav", 50), ("document", "c.pdf", 1)]
    assert row.turns[0].text == "see <image><image><audio><document>" and row.formatted.count("<image>") == 1


def test_control_strings_across_parts(spark):
    def text(x):
        return ("text", x, None, None, None, None, None)

    # made-up parts that form the template's control strings only where they meet
    parts = [text("a <"), text("/s> b [IN"), text(None), ("other", "ST] <", None, None, None, None, None), ("image", None, "a.png", 1, 1, None, None), text("image> <"), text("image>")]
    turns = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", [text("next")])], f"conv_id int, turn int, role string, parts array<{PART}>")
    row = format_conversations(turns).select("*", read_turns(F.col("formatted")).alias("turns")).first()
    assert [tuple(t) for t in row.turns] == [("assistant", "a </s> b [INST] <<image>image> <image>"), ("user", "next")]
    assert len(row.attachments) == 1 and row.formatted.count("<image>") == 1


def test_blank_lines_take_linear_time(spark):
    rows = spark.createDataFrame([(1, "\n" * 200_000), (2, "a\n" + " \n" * 100_000 + "All rights reserved.")], "doc_id int, text string")
    started = time.monotonic()
    assert [r.license for r in scan_licenses(rows).collect()] == [None, None]
    assert time.monotonic() - started < 20


def test_license_texts_match_whatever_their_spelling(spark):
    mit = "The MIT Licence (MIT)\n\nCopyright (c) 2021 A. Person\n\n" + LICENSES[2][1].upper()
    rows = [(1, mit), (2, mit + " and more"), (3, None), (4, ""), (5, "Some words.\nReleased under the MIT license\nmore")]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [got[i].license for i in range(1, 6)] == ["MIT", None, None, None, None]
    assert got[5].notices == ["MIT"] and got[3].digest is None and got[4].notices == []


def test_copyright_lines_without_a_year(spark):
    wrapped = LICENSES[2][1].replace("AUTHORS OR COPYRIGHT", "AUTHORS OR\nCOPYRIGHT")
    owners = ["Copyright (c) Some Company and its affiliates.", "© Some Company", "Copyright © Some Company", "Copyright Some Company, Inc.", " * Copyright {yyyy} {name}"]
    rows = [(i, f"MIT License\n\n{owner}\n\n{wrapped}") for i, owner in enumerate(owners)]
    rows.append((-1, wrapped.replace("COPYRIGHT HOLDERS BE LIABLE", "BE LIABLE")))  # wording is missing, so another text
    got = {r.doc_id: r.license for r in scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {i: "MIT" for i in range(len(owners))} | {-1: None}


def test_long_licenses_with_and_without_their_appendix(spark):
    texts = [(f.name.removesuffix(".txt").split("_")[0], f.read_text()) for f in (files("shoplake.llm") / "licenses").iterdir()]
    known = dict(texts)
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"} <= set(known)
    old = re.sub(r"51 Franklin Street, Fifth Floor, Boston, MA\s+02110-1301", "59 Temple Place, Suite 330, Boston, MA  02111-1307", known["LGPL-2.1"])
    rows = [*texts, ("Apache-2.0", known["Apache-2.0"].split("APPENDIX:")[0]), ("LGPL-2.1", old)]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(got) == len(rows) and all(r.license == r.doc_id for r in got)


def test_secrets(spark):
    # all credentials here are made up
    text = "é API_KEY: 'abcdef' token=abc AKIA" + "A1" * 8 + " " + "0a" * 12 + " signing_key: Zx8Qp2Lr9Tv4Wn7Ks1Yb6Hc3 auth: configuration_settings"
    found = find_secrets(text)
    assert [(k, text[a:b]) for k, a, b in found] == [("assign", "API_KEY: 'abcdef"), ("access", "AKIA" + "A1" * 8), ("hex", "0a" * 12), ("novel", "Zx8Qp2Lr9Tv4Wn7Ks1Yb6Hc3")]
    rows = spark.createDataFrame([(text,), (None,), ("",)], "text string").select(F.size(secret_spans(F.col("text"))), redact(F.col("text"), "#")).collect()
    assert [r[0] for r in rows] == [4, 0, 0]
    assert [r[1] for r in rows] == ["é #' token=abc # # signing_key: # auth: configuration_settings", None, ""]


def test_long_keys_over_small_alphabets():
    # random strings made up for this test, no real keys
    chance = random.Random(3)
    for alphabet in ("0123456789", "0123456789ABCDEF", string.ascii_uppercase + "234567", string.ascii_letters + string.digits + "+/"):
        for length in (20, 64, 96, 128, 256, 1024, 5000):
            key = "".join(chance.choices(alphabet, k=length))
            text = f"some words\nprivate_key: {key}\nmore words"
            assert [text[a:b] for _, a, b in find_secrets(text)] == [key], (alphabet, length)
    for plain in ("=" * 200, "A0" * 50, "/usr/share/common/" * 10, "configuration_settings_" * 8):
        assert find_secrets(f"private_key: {plain}") == []


def test_pem_private_keys():
    # a random body made up for this test, no real key
    body = "\n".join("".join(random.Random(i).choices(string.ascii_letters + string.digits + "+/", k=64 if i < 25 else 30)) for i in range(26))
    for kind in ("", "RSA ", "OPENSSH "):
        for end in (f"\n-----END {kind}PRIVATE KEY-----\nmore words", ""):
            text = f"words\n-----BEGIN {kind}PRIVATE KEY-----\n{body}{end}"
            assert [text[a:b] for _, a, b in find_secrets(text)] == [body]
    line = "key = '-----BEGIN PRIVATE KEY-----\\n" + body.replace("\n", "\\n") + "\\n-----END PRIVATE KEY-----'"
    assert len(find_secrets(line)) == 1
    assert find_secrets(f"-----BEGIN PUBLIC KEY-----\n{body}\n-----END PUBLIC KEY-----") == []
    assert find_secrets("-----BEGIN PRIVATE KEY-----\n(your key)\n-----END PRIVATE KEY-----") == []
