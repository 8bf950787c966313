"""Find credentials in text: known forms, and strings that nothing around them explains.

A string in a sensitive context (``signing_key: ...``) and the body of a PEM
private key are candidates. Their novelty is the number of compressed bytes
that they add to their line when the compressor already knows the text around
them and common identifiers, as a share of what random strings of the same
length and alphabet add. Words, paths and placeholders add little; random keys
add as much as other random strings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from random import Random
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "novel")

CONTEXT_WORDS = ("key", "secret", "credential", "auth", "bearer", "passphrase", "pwd", "private", "signature", "session")
CONTEXT = re.compile(rf"""(?:{'|'.join(CONTEXT_WORDS)})[A-Za-z_-]{{0,20}}["']?\x20{{0,3}}(?:[:=]|=>|\x20)\x20{{0,3}}["']?([A-Za-z0-9+/_=.~-]{{16,}})""", re.I | re.A)
#: The body up to the end line; where that is missing, the long base64 lines.
PEM = re.compile(r"""-----BEGIN\x20[A-Z0-9\x20]{0,40}PRIVATE\x20KEY(?:\x20BLOCK)?-----(?:\s|\\[nr])*+
    ((?:[^-]|-(?!----))++(?=-----END) | (?:[A-Za-z0-9+/=]{40,}+(?:\s|\\[nr])*+)++(?:[A-Za-z0-9+/=]*\Z)?)""", re.A | re.X)
PEM_LINE = re.compile(r"[A-Za-z0-9+/=]{32}", re.A)
#: Alphabets of keys, the smaller ones first; any other string counts as one over the last.
ALPHABETS = [digits, digits + "abcdef", digits + "ABCDEF", ascii_uppercase + "234567", ascii_lowercase + digits, ascii_uppercase + digits,
             ascii_lowercase + ascii_uppercase + digits, ascii_lowercase + ascii_uppercase + digits + "+/_=.~-"]
#: Identifiers and placeholders that often stand where a secret could.
IDENTIFIERS = " ".join("""
access_key access_key_id account_name api_endpoint api_version application authentication authorization_code
base64 bearer boolean callback_url certificate changeme client_id client_secret collection configuration
connection_string content_type controller credentials database default_value description development
directory disabled enabled encryption environment example.com expires_in false filename function get_secret
grant_type header_name host_name http https identifier implementation import index integer interface
keyboard_interactive keystore localhost location manager metadata method_name none null number object
os.environ organization parameter password_hash path permission placeholder port private_key process.env
production profile project_id properties provider public_key redirect_uri refresh_token region repository
request response return role_name schema secret_key_base self service_account session_id settings signature
source staging string subscription system table_name template timeout timestamp token_type true undefined
user_name username utf-8 value variable version webhook_url your_api_key_here your_password_here xxxxxxxx
""".split())
SURROUNDINGS = 2000
NOVELTY = 0.8
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


@lru_cache(256)
def _random_string(alphabet: str, length: int, seed: int) -> str:
    return "".join(Random(seed).choices(alphabet, k=length))


def novelty(text: str, start: int, end: int, surroundings: int = SURROUNDINGS, enough: float = NOVELTY) -> float:
    """Compressed bytes that ``text[start:end]`` adds to the start of its line, as a share of what it could add.

    That is a byte for each character or, if less, what the most compressible of four random strings
    of its length and alphabet adds. These are only tried if the string adds less than ``enough`` a character.
    """
    line = max(text.rfind("\n", 0, start) + 1, start - surroundings)
    around = text[max(0, line - surroundings): line] + text[end: end + surroundings]
    known = zstandard.ZstdCompressionDict((around + " " + IDENTIFIERS).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    size = lambda x: len(zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False).compress(x.encode()))
    before, length = text[line:start], end - start
    least = size(before)
    added = size(text[line:end]) - least
    if added >= enough * length:
        return added / length
    used = set("".join(text[start:end].split()).rstrip("="))
    alphabet = next((x for x in ALPHABETS if used <= set(x)), ALPHABETS[-1])
    longer = 1 << (length - 1).bit_length()  # few lengths, so that strings are used again
    return added / min(length, *(size(before + _random_string(alphabet, longer, seed)[:length]) - least for seed in range(4)))


def find_secrets(text: str, threshold: float = NOVELTY) -> list[tuple[str, int, int]]:
    """(kind, start, end) in characters, by start and then kind as in ``KINDS``.

    The first three kinds are known forms, each found from left to right without
    overlaps. ``novel`` spans are bodies of private keys, and incompressible strings
    in a sensitive context that touch none of the others.
    """
    found, lower = [], text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    if "-----BEGIN " in text:
        for m in PEM.finditer(text):
            start, end = m.start(1), m.start(1) + len(m[1].rstrip())
            if PEM_LINE.search(m[1]) and novelty(text, start, end, enough=threshold) >= threshold:
                found.append(("novel", start, end))
    if any(word in lower for word in CONTEXT_WORDS):
        known = sorted(found, key=lambda x: x[1])
        for m in CONTEXT.finditer(text):
            start, end = m.span(1)
            if not any(a < end and start < b for _, a, b in known) and novelty(text, start, end, enough=threshold) >= threshold:
                found.append(("novel", start, end))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def secret_spans(text: Column) -> Column:
    """The secrets of each whole text, as ``find_secrets`` gives them; none for null and empty texts."""
    def scan(texts: pa.Array) -> pa.Array:
        rows = ([{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t.as_py() or "")] for t in texts)
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return F.arrow_udf(scan, SPANS).asNondeterministic()(text)


def _redacted(text: str, mark: str) -> Iterator[str]:
    done = 0
    for _, start, end in find_secrets(text):
        if start >= done:
            yield text[done:start] + mark
        done = max(done, end)
    yield text[done:]


def redact(text: Column, mark: str = "[REDACTED]") -> Column:
    """Each text with every secret, or overlapping secrets, replaced by ``mark``; null stays null."""
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array((None if t.as_py() is None else "".join(_redacted(t.as_py(), mark)) for t in texts), pa.string())

    return F.arrow_udf(clean, "string").asNondeterministic()(text)


def span_digests(spans: Column) -> list[Column]:
    """Counts of the known kinds, a SHA-256 of their ``kind:start:end`` list, and the list of all spans."""
    listed = lambda x: F.array_join(F.transform(x, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return [*map(count, KINDS[:3]), F.sha2(listed(F.filter(spans, lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
            listed(spans).alias("spans")]
