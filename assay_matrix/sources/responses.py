"""Stored raw lookup responses: classify each one and parse its CSV body.

Each body carries its own header (columns in any order) and may quote
commas, doubled quotes and newlines, so bodies cannot go through Spark's
line-based CSV reader; they are parsed by a small Arrow-batched helper
(``mapInPandas``) with the standard ``csv`` module, once per response, in
whichever task holds the response.

Classes: ``transport`` when no response arrived (null status);
``malformed`` when the body is null, empty or not valid CSV (broken
quoting, or a data line with more fields than the header); ``not_found``
when the header lacks ``AID`` or ``Bioactivity Outcome``; else ``ok``. The
status code is otherwise ignored.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

TRANSPORT = "transport"
MALFORMED = "malformed"
NOT_FOUND = "not_found"
OK = "ok"

# Header names the parser needs, in the service's spelling.
AID_FIELD = "AID"
CID_FIELD = "CID"
OUTCOME_FIELD = "Bioactivity Outcome"

PARSED_SCHEMA = (
    "request_id long, class string, detail string, n_records long, "
    "records array<struct<line:long, aid:long, cid:long, outcome:string>>"
)

_INTEGER = re.compile(r"^[+-]?[0-9]+$")


def _as_int(text):
    if text is None:
        return None
    t = text.strip()
    if not _INTEGER.match(t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


def parse_body(status, body) -> tuple[str, str | None, int, list]:
    """Class, problem detail, record count and records of one response."""
    if status is None or (isinstance(status, float) and pd.isna(status)):
        return TRANSPORT, "no response", 0, []
    if body is None or body == "":
        return MALFORMED, "empty body", 0, []
    csv.field_size_limit(sys.maxsize)  # fields of any length are valid
    try:
        rows = [r for r in csv.reader(io.StringIO(body, newline=""), strict=True) if r]
    except csv.Error as err:
        return MALFORMED, f"invalid CSV: {err}", 0, []
    if not rows:
        return MALFORMED, "no header", 0, []
    header = [h.strip(" ") for h in rows[0]]
    data = rows[1:]
    for i, r in enumerate(data, start=1):
        if len(r) > len(header):
            return MALFORMED, f"data line {i} has {len(r)} fields, header {len(header)}", 0, []
    if AID_FIELD not in header or OUTCOME_FIELD not in header:
        return NOT_FOUND, "header lacks AID or Bioactivity Outcome", 0, []
    ia, io_ = header.index(AID_FIELD), header.index(OUTCOME_FIELD)
    ic = header.index(CID_FIELD) if CID_FIELD in header else None
    out = []
    for i, r in enumerate(data, start=1):
        aid = _as_int(r[ia]) if ia < len(r) else None
        cid = _as_int(r[ic]) if ic is not None and ic < len(r) else None
        outcome = r[io_] if io_ < len(r) and r[io_] != "" else None
        out.append({"line": i, "aid": aid, "cid": cid, "outcome": outcome})
    return OK, None, len(out), out


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        parsed = [parse_body(s, t) for s, t in zip(b["status"].tolist(), b["body"].tolist())]
        yield pd.DataFrame(
            {
                "request_id": b["request_id"].astype("int64").values,
                "class": [p[0] for p in parsed],
                "detail": [p[1] for p in parsed],
                "n_records": [p[2] for p in parsed],
                "records": [p[3] for p in parsed],
            }
        )


def parse_responses(responses: DataFrame) -> DataFrame:
    """``request_id, class, detail, n_records, records`` for every response."""
    return responses.select("request_id", "status", "body").mapInPandas(_parse_batches, PARSED_SCHEMA)
