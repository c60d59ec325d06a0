"""Find credentials in text: keywords first, then patterns where a keyword stands.

One Aho-Corasick pass per text finds every keyword. A pattern is tried only at those
places, anchored there, so most text never meets a regular expression. Keys of a long
run of hexadecimal digits have no keyword and are searched for directly. Tokens that
carry a checksum count only if it is right.
"""

from __future__ import annotations

import re
import string
import zlib
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "github", "npm")
BASE_KINDS = KINDS[:3]

_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

#: Keyword (in lower case) to the kind of secret that may begin there.
KEYWORDS = {
    "password": "assign",
    "passwd": "assign",
    "secret": "assign",
    "token": "assign",
    "apikey": "assign",
    "api_key": "assign",
    "akia": "access",
    "ghp_": "github",
    "gho_": "github",
    "ghu_": "github",
    "ghs_": "github",
    "ghr_": "github",
    "npm_": "npm",
}

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SPANS = "array<struct<kind:string,start:int,end:int>>"
_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        found.add_word(word, (len(word), kind))
    found.make_automaton()
    return found


def checksum62(body: str) -> str:
    """CRC-32 of a token's random part as six base-62 digits."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits


def _match(kind: str, text: str, at: int) -> tuple[int, bool] | None:
    """Where the pattern of `kind` that begins at `at` ends, and whether it is a secret."""
    if kind == "assign":
        m = _ASSIGN.match(text, at)
        return m and (m.end(), m.end(1) - m.start(1) >= 12)
    if kind == "access":
        m = _ACCESS.match(text, at)
        return m and (m.end(), m.end() - at >= 18)
    m = _CHECKED.match(text, at)
    return m and (m.end(), checksum62(m[1]) == m[2])


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret, by start; matches of one kind never overlap."""
    lower = text.lower()
    if len(lower) != len(text):  # a letter whose lower case is longer would shift what follows
        lower = text.translate(_ASCII_LOWER)
    hits = sorted((end + 1 - size, kind) for end, (size, kind) in _automaton().iter(lower))
    free = dict.fromkeys(KINDS, 0)
    spans = [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    for at, kind in hits:
        if at >= free[kind] and (m := _match(kind, text, at)):
            free[kind] = m[0]
            if m[1]:
                spans.append((kind, at, m[0]))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _find_all(texts: pa.Array) -> pa.Array:
    rows = [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t.as_py() or "")] for t in texts]
    return pa.array(rows, _SPANS_ARROW)


def _redact_all(texts: pa.Array) -> pa.Array:
    return pa.array([redact(t.as_py()) for t in texts], pa.string())


def redact(text: str | None) -> str | None:
    """The text with each secret replaced by `[SECRET]`; overlapping secrets by one."""
    if not text or not (spans := find_secrets(text)):
        return text
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += text[at:start], "[SECRET]"
        at = max(at, end)
    return "".join([*out, text[at:]])


def secret_spans(text: Column) -> Column:
    """Secrets of a text as (kind, start, end) in code points, end exclusive; null and empty texts have none."""
    return F.arrow_udf(_find_all, SPANS)(text.cast("string"))


def without_secrets(text: Column) -> Column:
    """The text with its secrets replaced; null stays null."""
    return F.arrow_udf(_redact_all, "string")(text.cast("string"))
