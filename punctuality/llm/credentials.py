"""Secrets in texts: assignments, access ids, long hex, and encoded keys.

Three kinds are plain patterns. Encoded keys and signed tokens are confirmed by
their structure before they are reported: a base64 or hex run is decoded and
must parse as a private key whose nested lengths add up, or as a token whose
header names its signature algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from punctuality.llm.words import slices, utf8

# In the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "private_key", "signed_token")

ASSIGN = re.compile(r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"""
                    r"""|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""")
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
ARMOURED = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+)-----END [A-Z ]*PRIVATE KEY-----")
DOTTED = re.compile(r"[A-Za-z0-9_.-]+")
OPENING = "eyJ"  # how an encoded JSON object begins
OPENSSH = b"openssh-key-v1\0"

_HEX = np.isin(np.arange(256), list(b"0123456789abcdefABCDEF"))
_BASE64 = _HEX | np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *b"+/_-"])


def _decode(text: str) -> bytes:
    text = re.sub(r"\s", "", text).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of consecutive DER elements that fill ``data``."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at:at + width], "big"), at + width
        if at + size > len(data):
            return None
        out.append((tag, data[at:at + size]))
        at += size
    return out


def is_private_key(data: bytes) -> bool:
    """Whether ``data`` is an encoded private key (PKCS#1, PKCS#8, SEC1 or OpenSSH)."""
    if data.startswith(OPENSSH):
        at = len(OPENSSH)
        for _ in range(3):  # cipher, key derivation and its options
            if at + 4 > len(data):
                return False
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return at + 4 <= len(data) and int.from_bytes(data[at:at + 4], "big") >= 1
    outer = _elements(data) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return False
    parts = _elements(outer[0][1]) or []
    tags = [tag for tag, _ in parts]
    if tags[:1] != [2] or parts[0][1] not in (b"\0", b"\1"):
        return False
    return (len(tags) >= 9 and set(tags[:9]) == {2}) or tags[1:2] == [4] or (
        tags[1:3] == [0x30, 4] and (_elements(parts[1][1]) or [(0, b"")])[0][0] == 6)


def is_signed_token(text: str) -> bool:
    """Whether ``text`` is a signed web token: its header names an algorithm
    and its claims are an object."""
    header, claims, _ = text.split(".")
    try:
        header, claims = json.loads(_decode(header)), json.loads(_decode(claims))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def signed_tokens(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every signed token. Each run of parts between dots is
    cut once, so the work follows the length of the text."""
    for run in DOTTED.finditer(text):
        parts = run[0].split(".")
        begins = list(accumulate((len(part) + 1 for part in parts), initial=run.start()))
        number = 0
        while number + 2 < len(parts):
            at = parts[number].find(OPENING)
            start, end = begins[number] + at, begins[number + 2] + len(parts[number + 2])
            if at >= 0 and parts[number + 1].startswith(OPENING) and parts[number + 2] and is_signed_token(text[start:end]):
                yield start, end
                number += 2
            number += 1


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every secret, sorted; ``kind`` counts ``KINDS``
    and offsets count characters."""
    out = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    out += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    out += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    armoured = [m for m in ARMOURED.finditer(text) if is_private_key(_decode(m[1]))]
    out += [(m.start(), 3, m.end()) for m in armoured]
    for m in ENCODED.finditer(text):
        if any(a.start() <= m.start() < a.end() for a in armoured):
            continue
        digits = m[0].lower()
        raw = bytes.fromhex(digits) if len(digits) % 2 == 0 and re.fullmatch("[0-9a-f]+", digits) else b""
        if is_private_key(raw) or is_private_key(_decode(m[0])):
            out.append((m.start(), 3, m.end()))
    out += [(start, 4, end) for start, end in signed_tokens(text)]
    return sorted(out)


def _with_long_run(data: np.ndarray, bounds: np.ndarray, kind: np.ndarray, size: int) -> np.ndarray:
    """Numbers of the texts that hold ``size`` bytes of a kind in a row."""
    breaks = np.concatenate([[-1], np.flatnonzero(~kind[data]), [len(data)]])
    wide = np.flatnonzero(np.diff(breaks) > size)
    low = np.searchsorted(bounds, breaks[wide] + 1, side="right") - 1
    high = np.searchsorted(bounds, breaks[wide + 1] - 1, side="right") - 1
    return np.concatenate([np.zeros(0, int), *map(np.arange, low, high + 1)]).astype(int)


def with_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, secrets)`` for every row: an array of ``(start, kind, end)``.

    A null or empty text has none. Only texts with a hint of a secret (a long
    run of code characters or a telling word) are searched by pattern.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    span = "array<struct<start:int,kind:int,end:int>>"
    arrow = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))

    def search(text: str | None, long_run: bool) -> list[dict]:
        if not text:
            return []
        lower = text.lower()
        if not long_run and "AKIA" not in text and "eyJ" not in text and "-----BEGIN" not in text \
                and not any(hint in lower for hint in ASSIGN_HINTS):
            return []
        return [{"start": start, "kind": kind, "end": end} for start, kind, end in find_secrets(text)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, bounds = utf8(part.column("text"))
                long_run = np.zeros(part.num_rows + 1, bool)
                for kind, size in ((_HEX, 24), (_BASE64, 40)):
                    long_run[_with_long_run(data, bounds, kind, size)] = True
                found = map(search, part.column("text").to_pylist(), long_run)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, arrow)], ["id", "secrets"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(scan, f"id {id_type}, secrets {span}").withColumnRenamed("id", id_col)
