"""Secret scan: pattern candidates plus secrets confirmed by decoding their structure.

Assignments to secret-like names, cloud access key ids and long hex strings are
reported as they match.  Three more kinds are reported only when their content
parses: signed tokens (a base64url header that is JSON and names an algorithm),
and private keys in base64 or hex (DER whose nested lengths add up and whose
fields are those of a private key, or an OpenSSH key container).  Both formats
state their own length, so a key ends there, whatever follows it.  Positions are code points, end exclusive.

Null and empty texts hold no secrets.  Repeated rows are scanned alike.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.batches import add_columns
from tierflow.session import table

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "signed_token", "private_key")
MASK = "[secret]"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SIGNED = re.compile(r"\b(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
KEY_START = re.compile(r"(?:M[A-I]|b3BlbnNzaC1rZXktdjE)[A-Za-z0-9+/]{30}")  # a DER sequence or an OpenSSH key
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])(?:30|6[Ff]70656[Ee]7373682[Dd]6[Bb]65792[Dd]763100)[0-9A-Fa-f]{22,}")
OPENSSH = b"openssh-key-v1\0"
HEAD = 1 << 16  # characters that surely hold all lengths before an OpenSSH key's secret part
LINE = re.compile(r"(?:\r?\n)?([A-Za-z0-9+/]+)={0,2}")


def _fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) fields that fill ``data`` exactly, or None if the lengths don't add up."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            wide = size & 0x7F
            if not 1 <= wide <= 4 or at + wide > len(data):
                return None
            size = int.from_bytes(data[at:at + wide], "big")
            at += wide
        if at + size > len(data):
            return None
        out.append((tag, data[at:at + size]))
        at += size
    return out


def stated_size(head: bytes) -> int | None:
    """How long the DER sequence or OpenSSH key is that begins with these bytes, by its own lengths."""
    if head.startswith(OPENSSH):
        keys = None
        at, fields = len(OPENSSH), 3  # cipher, key derivation and its options, each after its length
        while fields:
            if at + 4 > len(head):
                return None
            at, fields = at + 4 + int.from_bytes(head[at:at + 4], "big"), fields - 1
            if not fields and keys is None:  # then the public keys and the secret part
                keys = int.from_bytes(head[at:at + 4], "big")
                at, fields = at + 4, keys + 1
        return at
    if len(head) < 2 or head[0] != 0x30:
        return None
    size, wide = head[1], 0
    if size & 0x80:
        wide = size & 0x7F
        if not 1 <= wide <= 4:
            return None
        size = int.from_bytes(head[2:2 + wide], "big")
    return 2 + wide + size


def is_private_key(data: bytes) -> bool:
    """Whether decoded bytes are a private key: PKCS #1, PKCS #8, SEC 1 or OpenSSH."""
    if data.startswith(OPENSSH):
        return stated_size(data) == len(data)
    outer = _fields(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = _fields(outer[0][1])
    if not inner or inner[0][0] != 0x02 or len(inner[0][1]) != 1:
        return False
    tags = [tag for tag, _ in inner]
    return (len(tags) >= 9 and set(tags[:9]) == {0x02}
            or tags[1:3] == [0x30, 0x04] and bool(_fields(inner[1][1]))
            or tags[1:2] == [0x04] and inner[0][1] == b"\1")


def _is_signed(header: str) -> bool:
    try:
        parsed = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
        return isinstance(parsed, dict) and isinstance(parsed.get("alg"), str)
    except (ValueError, RecursionError):
        return False


def _is_base64_key(text: str) -> bool:
    text = "".join(text.split()).rstrip("=")
    try:
        return is_private_key(base64.b64decode(text + "=" * (-len(text) % 4)))
    except binascii.Error:
        return False


def _key_end(text: str, start: int) -> int | None:
    """Where the base64 private key that begins at ``start`` ends, if there is one."""
    head, at = [], start
    wanted = start + (HEAD if text[start] == "b" else 8)
    while line := LINE.match(text, at, wanted):
        head.append(line[1])
        at = line.end()
    digits = "".join(head)
    size = stated_size(base64.b64decode(digits[:len(digits) // 4 * 4]))
    if size is None:
        return None
    left, at = (8 * size + 5) // 6, start  # base64 digits to come
    while line := LINE.match(text, at, at + left + 5):
        left, at = left - len(line[1]), line.end()
        if left <= 0:
            return at if left == 0 and _is_base64_key(text[start:at]) else None
    return None


def _base64_keys(text: str):
    at = 0
    while m := KEY_START.search(text, at):
        end = _key_end(text, m.start())
        if end:
            yield m.start(), end
        at = end or m.start() + 1


def _hex_keys(text: str):
    for m in HEX_KEY.finditer(text):
        data = bytes.fromhex(m[0][:len(m[0]) // 2 * 2])
        size = stated_size(data)
        if size and size <= len(data) and is_private_key(data[:size]):
            yield m.start(), m.start() + 2 * size


def find_secrets(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every secret, by start and then in the order of ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found += [(start, 4, end) for start, end in _hex_keys(text)]
    if "eyJ" in text:
        found += [(m.start(), 3, m.end()) for m in SIGNED.finditer(text) if _is_signed(m[1])]
    if "M" in text or "b3Bl" in text:
        found += [(start, 4, end) for start, end in _base64_keys(text)]
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def scan(df: DataFrame, column: str = "text") -> DataFrame:
    """Add ``secrets``: kind, start and end of every secret in the whole text."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def worker():
        return lambda batch: [pa.array([[{"kind": k, "start": s, "end": e} for s, k, e in find_secrets(t or "")]
                                        for t in batch.column(column).to_pylist()], kind)]

    return add_columns(df, column, "secrets array<struct<kind:string,start:int,end:int>>", worker)


def mask(df: DataFrame, column: str = "text") -> DataFrame:
    """Replace every secret in a text column by ``MASK``; texts without any stay as they are."""
    def hide(text: str | None) -> str | None:
        if not text:
            return text
        out, done = [], 0
        for start, _, end in find_secrets(text):
            if start >= done:
                out += [text[done:start], MASK]
            done = max(done, end)
        return "".join(out) + text[done:]

    return add_columns(df, column, f"`{column}` string",
                       lambda: lambda batch: [pa.array(map(hide, batch.column(column).to_pylist()), pa.string())]
                       ).select(df.columns)


def secrets_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each pattern kind it holds, and where all secrets are."""
    found = scan(table(spark, folder, "documents").select("doc_id", "text"))

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    base = F.filter("secrets", lambda s: s.kind.isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
