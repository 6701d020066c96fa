"""Secrets in text, with structural confirmation of encoded keys and tokens.

Patterns propose candidates. Encoded ones are decoded, and reported only when
what comes out has the structure of a key or of a signed token.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from itertools import zip_longest

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from barledger.llm.spans import SPANS, in_order

BASE_KINDS = ["assign", "access", "hex"]
KINDS = [*BASE_KINDS, "token", "key"]

# Key words match in either case, ASCII letters only.
_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_SIGNED = re.compile(r"eyJ[A-Za-z0-9_-]+(?:\.[A-Za-z0-9_-]+){1,4}")
# An n or r after a backslash is a line break in a quoted string, not the first letter of a key.
_ENCODED = re.compile(r"(?<!\\(?=[nr]))[A-Za-z0-9+/_-]{40,}={0,2}|(?:[0-9a-fA-F]{2}){32,}")
# What may stand between two lines of a key: white space, escaped line breaks, and the ends of joined strings.
_BREAK = r"""(?:\\++[nr]|\\?\s|\\*+["'`][\s+.,\\]*+["'`])"""
_BREAKS = re.compile(_BREAK)
_ESCAPED_BREAK = re.compile(r"\\+[nr]")
_NEXT_LINE = re.compile(_BREAK + "++([A-Za-z0-9+/_-]+={0,2})")
_ARMOUR = re.compile(r"-----BEGIN ([A-Z0-9 ]{0,40}PRIVATE KEY)-----")


def _unbase64(text: str) -> bytes:
    """Decodes either base64 alphabet, padded or not; empty where that fails."""
    text = text.rstrip("=").translate(str.maketrans("-_", "+/"))
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def signed_token(text: str) -> str | None:
    """Algorithm named in the header of a signed or encrypted web token."""
    try:
        header = json.loads(_unbase64(text.split(".", 1)[0]))
    except (ValueError, RecursionError):
        return None
    return str(header["alg"]) if isinstance(header, dict) and isinstance(header.get("alg"), str) else None


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of DER elements that fill ``data`` exactly; None where lengths don't add up."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            n = size & 0x7F
            if not 1 <= n <= 4 or at + n > len(data):
                return None
            size = int.from_bytes(data[at:at + n], "big")
            at += n
        if at + size > len(data):
            return None
        out.append((tag, data[at:at + size]))
        at += size
    return out


OPENSSH = b"openssh-key-v1\0"
INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30


def private_key(data: bytes) -> str | None:
    """Kind of private key in decoded bytes, told by its nested lengths."""
    if data.startswith(OPENSSH):
        size = int.from_bytes(data[15:19], "big")
        return "openssh" if 0 < size <= 64 and len(data) > 19 + size else None
    outer = _elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return None
    parts = _elements(outer[0][1]) or []
    tags = [tag for tag, _ in parts]
    if tags[:3] == [INTEGER, SEQUENCE, OCTETS]:
        algorithm = _elements(parts[1][1])
        return "pkcs8" if algorithm and algorithm[0][0] == OBJECT_ID else None
    if len(tags) >= 9 and set(tags[:9]) == {INTEGER}:
        return "rsa"
    if tags[:2] == [INTEGER, OCTETS] and parts[0][1] == b"\x01":
        return "ec"
    if len(tags) == 2 and tags == [SEQUENCE, OCTETS]:
        return "encrypted pkcs8"
    return None


def _least_size(data: bytes) -> int:
    """Bytes that a private key beginning with ``data`` takes at least; 0 if no key begins so."""
    if data.startswith(OPENSSH):
        at = len(OPENSSH)
        for _ in range(3):  # cipher, key derivation and its options
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        keys = int.from_bytes(data[at:at + 4], "big")
        at += 4
        for _ in range(min(keys, 8) + 1):  # public keys, then the private part
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return at
    if len(data) < 8 or data[0] != SEQUENCE:
        return 0
    n = data[1] & 0x7F if data[1] & 0x80 else 0
    inner = data[2 + n:4 + n]
    # A key begins with a version of one byte, an encrypted one with the name of its cipher.
    if n > 4 or not (inner == bytes([INTEGER, 1]) or inner[:1] == bytes([SEQUENCE])):
        return 0
    return 2 + n + (int.from_bytes(data[2:2 + n], "big") if n else data[1])


def _wrapped_key(text: str, first: re.Match) -> tuple[int, str] | None:
    """End and kind of a base64 key that starts with the match ``first`` and goes on in the lines after it.

    The lengths inside the key tell how many lines belong to it, however many.
    """
    lines, end = [first[0]], first.end()
    size = len(first[0].rstrip("="))
    need = _least_size(_unbase64(first[0][:len(first[0]) // 4 * 4]))
    while size * 3 // 4 < need:
        while size * 3 // 4 < need:
            line = _NEXT_LINE.match(text, end)
            if not line:
                return None
            lines.append(line[1])
            size, end = size + len(line[1].rstrip("=")), line.end()
        # Some keys hold several lengths in a row: the next one can be read only now.
        so_far = "".join(lines)
        need = _least_size(_unbase64(so_far[:len(so_far) // 4 * 4]))
    kind = private_key(_unbase64("".join(lines))) if end > first.end() else None
    return (end, kind) if kind else None


def find_secrets(text: str | None) -> list[tuple[str, int, int, str | None]]:
    """Spans of secrets in a text: kind, start, end (code points, end exclusive) and confirmed structure.

    ``assign`` (a value given to a password-like name), ``access`` (cloud access
    key ids) and ``hex`` (long lower-case hex runs) are always reported;
    ``token`` and ``key`` only when they decode to a token header or private key.
    """
    text = text or ""
    found = [("assign", m.start(), m.end(), None) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", m.start(), m.end(), None) for m in _ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end(), None) for m in _HEX.finditer(text)]
    for m in _SIGNED.finditer(text):
        if algorithm := signed_token(m[0]):
            found.append(("token", m.start(), m.end(), algorithm))
    armoured, openings = [], list(_ARMOUR.finditer(text))
    for m, after in zip_longest(openings, openings[1:]):
        closing = f"-----END {m[1]}-----"
        # An end belongs to the nearest opening before it.
        if (end := text.find(closing, m.end(), after.start() if after else len(text))) < 0:
            continue
        lines = [x for x in _ESCAPED_BREAK.sub("\n", text[m.end():end]).splitlines() if ":" not in x]
        if kind := private_key(_unbase64("".join(_BREAKS.sub("", "\n".join(lines)).split()).replace("\\", ""))):
            covered = end + len(closing)
            found.append(("key", m.start(), covered, kind))
            armoured.append((m.start(), covered))
    covered, at = 0, 0
    for m in _ENCODED.finditer(text):
        while at < len(armoured) and armoured[at][1] <= m.start():
            at += 1
        if m.start() < covered or (at < len(armoured) and armoured[at][0] <= m.start()):
            continue
        is_hex = len(m[0]) % 2 == 0 and re.fullmatch("[0-9a-fA-F]+", m[0])
        if wrapped := _wrapped_key(text, m):
            covered, kind = wrapped
            found.append(("key", m.start(), covered, kind))
        elif kind := (is_hex and private_key(bytes.fromhex(m[0]))) or private_key(_unbase64(m[0])):
            found.append(("key", m.start(), m.end(), kind))
    return in_order(found, KINDS)


def secrets_column(text: Column) -> Column:
    """Secrets in each text (see ``find_secrets``) as an array of spans; empty for null and empty texts."""
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "detail"), s)) for s in find_secrets(t)] for t in texts],
                         dtype=object)
    return spans(text)
