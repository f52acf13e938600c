"""Find credentials in texts: known shapes, and runs of random-looking characters.

Three patterns catch values assigned to telling names, access key ids and
long hexadecimal strings. Beyond them, a window slides over every long
unbroken string of key characters and keeps the Shannon entropy of its
content from running counts, so a step costs the same for any window size.
Windows over the limit of their character class are joined into spans. Windows
that lie mostly in allow-listed parts (identifiers in canonical form, words,
numbers, placeholders) are passed over; what the patterns find always stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2
from string import hexdigits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay_matrix.llm.documents import documents, texts

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_DIGITS = re.compile(r"[0-9a-f]{32,}")

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
# Bits per character that a window must reach, by the characters in it. Of
# random windows of each class, 99 % do. Letters of one case alone, and digits
# alone, never count: words run together and numbers look the same.
HEX, ONE_CASE, LETTERS, TWO_CASES, SYMBOLS = range(5)
LIMITS = (2.9, 3.2, 3.5, 3.6, 3.6)

# What a span is called, by all its characters.
CLASSES = (
    ("entropy_hex", re.compile(r"[0-9a-fA-F]+")),
    ("entropy_alnum", re.compile(r"[A-Za-z0-9]+")),
    ("entropy_base64", re.compile(r"[A-Za-z0-9+/_=-]+")),
)
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, *(name for name, _ in CLASSES))

# UUIDs, dates with times, placeholders, and what names are made of: words, also
# several run together with capitals, and numbers. Each pattern holds for a part
# between separators or for several such parts.
ALLOWED = (
    r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"[0-9T_+-]+",
    r"(?i:[a-z0-9]*(example|placeholder|changeme|xxxxxx|000000|123456)[a-z0-9]*)",
    r"[A-Z]{0,15}[a-z]*([A-Z][a-z]{2,})*[0-9]*",
    r"[0-9]+([a-z]*|[A-Z]*)",
)

# A character enters before the oldest one leaves, so a count can exceed the window by one.
_WEIGHT = [0.0, *(n * log2(n) for n in range(1, WINDOW + 2))]


def _class_of(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


def _limit(kinds: list[int], hexadecimal: int, limits: tuple[float, ...]) -> float:
    lower, upper, digits, symbols = kinds
    if symbols:
        return limits[SYMBOLS]
    if not digits:
        return limits[LETTERS] if lower and upper else float("inf")
    if not lower and not upper:
        return float("inf")
    if hexadecimal == WINDOW:
        return limits[HEX]
    return limits[TWO_CASES if lower and upper else ONE_CASE]


def random_stretches(text: str, limits: tuple[float, ...] = LIMITS, passed: frozenset[int] | set[int] = frozenset()) -> Iterator[tuple[int, int]]:
    """Maximal stretches covered by windows that reach the limit of their characters.

    Windows with more than half of their places in ``passed`` don't count.
    """
    counts: dict[str, int] = {}
    kinds, hexadecimal, allowed = [0, 0, 0, 0], 0, 0
    total, first, last = 0.0, -1, -1
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += _WEIGHT[n + 1] - _WEIGHT[n]
        kinds[_class_of(c)] += 1
        hexadecimal += c in hexdigits
        allowed += i in passed
        if i >= WINDOW:
            gone = text[i - WINDOW]
            n = counts[gone]
            counts[gone] = n - 1
            total -= _WEIGHT[n] - _WEIGHT[n - 1]
            kinds[_class_of(gone)] -= 1
            hexadecimal -= gone in hexdigits
            allowed -= i - WINDOW in passed
        if i >= WINDOW - 1 and 2 * allowed <= WINDOW and log2(WINDOW) - total / WINDOW >= _limit(kinds, hexadecimal, limits):
            if i - WINDOW + 1 > last:
                if first >= 0:
                    yield first, last
                first = i - WINDOW + 1
            last = i + 1
    if first >= 0:
        yield first, last


def find_spans(text: str, allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every span in ``text``, in that order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if m.end() - m.start(2) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX_DIGITS.finditer(text)]
    for m in CANDIDATE.finditer(text):
        s = m.group()
        if s.isdigit() or s.isalpha() and (s.islower() or s.isupper()):
            continue
        passed = {i for p in allowed.finditer(s) for i in range(*p.span())}
        for a, b in random_stretches(s, passed=passed):
            kind = next(k for k, (_, chars) in enumerate(CLASSES) if chars.fullmatch(s[a:b]))
            found.append((a + m.start(), len(PATTERN_KINDS) + kind, b + m.start()))
    return sorted(found)


def find_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``doc_id`` and ``spans``: kind, start and end (exclusive) of each find, in code points.

    One row per input row. An absent or empty text has no spans. Spans of
    different kinds may overlap: a random value assigned to a telling name
    is found both ways. Every text is searched in full, row by row, so
    repeated rows and ids are no matter.
    """
    pattern = rf"(?<![A-Za-z0-9])(?:{'|'.join(f'(?:{p})' for p in allowed) or '(?!)'})(?![A-Za-z0-9])"
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def search(batches):
        passed = re.compile(pattern)
        for batch in batches:
            found = [
                [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(text, passed)]
                for text in (value.as_py() for value in batch["text"])
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, spans)], ["doc_id", "spans"])

    return texts(docs).mapInArrow(search, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every stored document: counts by pattern, and all spans as text."""
    found = find_secrets(documents(spark, folder))

    def joined(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))

    def count(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")

    patterns = F.filter("spans", lambda s: s.kind.isin(*PATTERN_KINDS))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(joined(patterns), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
