"""Secret scans: a keyword automaton finds where to look, anchored patterns look there.

One Aho-Corasick pass over the lower-cased text finds every keyword that a secret starts
with.  Each pattern is then matched only at its own keyword's positions, in order and without
overlaps, which gives the same spans as searching the whole text with it.  Hexadecimal runs
have no keyword; a run of 32 characters always covers a multiple of 32, so the run is
looked for only around such positions that hold a hexadecimal digit.

Tokens that carry a checksum count only if it holds: their last six characters are the
CRC-32 of the random part in base 62.
"""

from __future__ import annotations

import re
import zlib
from functools import cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "checked_token")
HEX_LENGTH = 32
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# Published prefixes of personal, OAuth, user, server and refresh tokens, and of registry tokens.
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked_token": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
_HEX = np.zeros(256, bool)
_HEX[list(b"0123456789abcdef")] = True


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def checksum_holds(body: str, check: str) -> bool:
    """Whether ``check`` is the CRC-32 of ``body`` in six base-62 digits."""
    value = 0
    for char in check:
        value = value * 62 + BASE62.index(char)
    return value == zlib.crc32(body.encode())


def _hex_runs(text: str) -> list[tuple[int, int]]:
    """Runs of 32 or more characters 0-9a-f."""
    # One byte per character; characters beyond Latin-1 become "?".
    is_hex = _HEX[np.frombuffer(text.encode("latin-1", "replace"), np.uint8)]
    runs, done = [], 0
    for at in (np.flatnonzero(is_hex[::HEX_LENGTH]) * HEX_LENGTH).tolist():
        if at < done:
            continue
        start = at
        while start > done and is_hex[start - 1]:
            start -= 1
        end = at + 1
        while end < len(is_hex) and is_hex[end]:
            end += 1
        if end - start >= HEX_LENGTH:
            runs.append((start, end))
        done = end
    return runs


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) in code points, by start and then kind; null is empty."""
    if not text:
        return []
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    spans = [("hex", a, b) for a, b in _hex_runs(text)]
    free = dict.fromkeys(KEYWORDS, 0)  # where the next match of a kind may start
    for last, (kind, length) in _automaton().iter(lowered):
        start = last - length + 1
        if start < free[kind]:
            continue
        if kind == "assign":
            if match := ASSIGN.match(text, start):
                free[kind] = match.end()
                if len(match[1]) >= 8:
                    spans.append((kind, start, match.end()))
        elif kind == "access":
            if match := ACCESS.match(text, start):
                free[kind] = match.end()
                if match.end() - start >= 16:
                    spans.append((kind, start, match.end()))
        elif (match := CHECKED.match(text, start)) and checksum_holds(match[1], match[2]):
            free[kind] = match.end()
            spans.append((kind, start, match.end()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column) -> Column:
    """An array of structs (kind, start, end); empty for null and empty texts."""
    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)]
                          for t in texts], dtype=object)

    return spans(text)


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with every secret replaced by ``mark``; overlapping spans become one."""
    spans = sorted((a, b) for _, a, b in find_secrets(text))
    if not spans:
        return text
    parts, at = [], 0
    for start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced, and ``n_chars`` (if there) brought
    up to date where the text changed.  All rows and all other columns stay."""
    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(t) for t in texts], dtype=object)

    names = docs.columns
    out = docs.withColumn("__clean", cleaned("text"))
    if "n_chars" in names:
        changed = ~F.col("__clean").eqNullSafe(F.col("text"))
        out = out.withColumn("n_chars", F.when(changed, F.length("__clean")).otherwise(F.col("n_chars"))
                             .cast(docs.schema["n_chars"].dataType))
    return out.withColumn("text", F.col("__clean")).select(*[F.col(f"`{c}`") for c in names])
