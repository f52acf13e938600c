"""Jobs without a SQL statement, checked against plain-Python versions on the stored tables."""

import os
import xml.etree.ElementTree as ET

import pandas as pd
import pytest

from assay_matrix.plans import metadata, responses
from assay_matrix.sources.responses import MALFORMED, NOT_FOUND, OK, TRANSPORT, parse_body

FOLDERS = ["sf0.01", "odd"]


def _local(tag):
    return tag.rsplit("}", 1)[-1]


def _texts(root, path):
    nodes = [c for c in root if _local(c.tag) == "AssaySummary"]
    for step in path.split("/"):
        nodes = [c for n in nodes for c in n if _local(c.tag) == step]
    return [n.text for n in nodes if n.text]


def _docs(path):
    pdf = pd.read_parquet(os.path.join(path, "assays.parquet"))
    out = {}
    for aid, xml in zip(pdf["aid"], pdf["xml"]):
        if xml is None:
            continue
        try:
            out[int(aid)] = ET.fromstring(xml)
        except ET.ParseError:
            continue
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_catalog_and_properties_match_element_tree(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    docs = _docs(path)
    got = {r["aid"]: r for r in metadata.assay_catalog(spark, path).collect()}
    assert set(got) == set(docs)
    for aid, root in docs.items():
        first = lambda p: (_texts(root, p) or [None])[0]
        r = got[aid]
        assert r["source"] == first("SourceName") and r["name"] == first("Name")
        assert r["target_name"] == first("Target/Name") and r["target_accession"] == first("Target/Accession")
        assert r["method"] == first("Method")
        assert list(r["descriptions"]) == _texts(root, "Description")
        assert list(r["protocols"]) == _texts(root, "Protocol")
    props = {(r["aid"], r["property"]): list(r["texts"]) for r in metadata.assay_property(spark, path).collect()}
    assert props == {(a, p): _texts(root, p) for a, root in docs.items() for p in ("Name", "Description", "Target/Name")}


def _responses(path):
    pdf = pd.read_parquet(os.path.join(path, "assay_responses.parquet"))
    pdf["key"] = pdf["identifier"].str.replace(r"^[ \t\r\n]+|[ \t\r\n]+$", "", regex=True)
    parsed = [parse_body(None if pd.isna(s) else s, b) for s, b in zip(pdf["status"], pdf["body"])]
    pdf["cls"] = [p[0] for p in parsed]
    pdf["recs"] = [p[3] for p in parsed]
    pdf = pdf.sort_values(["fetched_at", "request_id"])
    eff = pdf.groupby(["list_id", "key", "attempt"]).tail(1).set_index(["list_id", "key", "attempt"])
    return pdf, eff


def _entries(path):
    r = pd.read_parquet(os.path.join(path, "roster_entries.parquet"))
    r["key"] = r["identifier"].str.replace(r"^[ \t\r\n]+|[ \t\r\n]+$", "", regex=True)
    return r[r["key"].notna() & (r["key"] != "")]


def _use(eff, lid, key):
    a1 = eff.loc[(lid, key, 1)] if (lid, key, 1) in eff.index else None
    a2 = eff.loc[(lid, key, 2)] if (lid, key, 2) in eff.index else None
    if a1 is not None and a1["cls"] == OK:
        return a1, None
    if a1 is not None and a1["cls"] == NOT_FOUND and a2 is not None and a2["cls"] == OK:
        return a2, None
    if a1 is not None and a1["cls"] == NOT_FOUND and a2 is not None:
        return None, a2["cls"]
    return None, (a1["cls"] if a1 is not None else TRANSPORT)


@pytest.mark.parametrize("folder", FOLDERS)
def test_response_jobs_match_pandas(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    pdf, eff = _responses(path)
    got = {(r["list_id"], r["identifier"], r["attempt"]): (r["request_id"], r["n_responses"])
           for r in responses.effective_responses(spark, path).collect()}
    sizes = pdf.groupby(["list_id", "key", "attempt"]).size()
    assert got == {k: (int(eff.loc[k, "request_id"]), int(sizes[k])) for k in eff.index}

    ent = _entries(path)
    want_skip, want_cells = {}, {}
    for lid, pos, key in zip(ent["list_id"], ent["pos"], ent["key"]):
        used, reason = _use(eff, lid, key)
        if used is None:
            want_skip[(lid, pos)] = (key, reason)
    got_skip = {(r["list_id"], r["pos"]): (r["identifier"], r["reason"])
                for r in responses.skipped_from_responses(spark, path).collect()}
    assert got_skip == want_skip
    assert {v[1] for v in want_skip.values()} <= {NOT_FOUND, MALFORMED, TRANSPORT}

    # Consensus matrix: cells per (list, text, aid) from the used body's lines.
    found = {}
    for lid, key in set(zip(ent["list_id"], ent["key"])):
        used, _ = _use(eff, lid, key)
        if used is None:
            continue
        codes = {}
        for rec in used["recs"]:
            if rec["aid"] is None:
                continue
            o = rec["outcome"]
            codes.setdefault(rec["aid"], set()).add(1 if o == "Active" else (-1 if o == "Inactive" else 0))
        found[(lid, key)] = {a: (next(iter(c)) if len(c) == 1 else 0) for a, c in codes.items()}
    kept = {}
    for (lid, key), cells in found.items():
        for a, v in cells.items():
            if v > 0:
                kept.setdefault(lid, {}).setdefault(a, 0)
                kept[lid][a] += 1
    want = {}
    for lid, pos, key in zip(ent["list_id"], ent["pos"], ent["key"]):
        if (lid, key) not in found:
            continue
        for a, n in kept.get(lid, {}).items():
            if n >= 10:
                want[(lid, pos, a)] = (key, float(found[(lid, key)].get(a, 0)))
    got_m = {(r["list_id"], r["pos"], r["aid"]): (r["identifier"], r["value"])
             for r in responses.consensus_matrix_from_responses(spark, path).collect()}
    assert got_m == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_response_status_and_records_match_parser(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    pdf, eff = _responses(path)
    got = {r["request_id"]: (r["class"], r["n_records"]) for r in responses.response_status(spark, path).collect()}
    assert got == {int(q): (c, len(rs)) for q, c, rs in zip(pdf["request_id"], pdf["cls"], pdf["recs"])}
    lines = responses.response_records(spark, path).count()
    assert lines == sum(len(rs) for c, rs in zip(pdf["cls"], pdf["recs"]) if c == OK)
    ent = _entries(path)
    want = 0
    for lid, key in set(zip(ent["list_id"], ent["key"])):
        used, _ = _use(eff, lid, key)
        if used is not None:
            want += len(used["recs"])
    assert responses.list_records_from_responses(spark, path).count() == want
