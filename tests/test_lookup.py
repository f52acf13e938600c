"""Identifier lookup with the CAS- retry, on hand-built synonyms (invented for the test)."""

from assay_matrix.operators import lookup, roster
from assay_matrix.plans import consensus
from tests.fixtures import records_df, roster_df

SYNONYMS = [
    ("name", "1-11-1", 11),
    ("name", "CAS-1-11-1", 44),
    ("name", "CAS-2-22-2", 22),
    ("name", "3-33-3", 33),
    ("name", "3-33-3", 44),
    ("name", "4-44-4", 55),
    ("name", "CAS-4-44-4", 44),
    ("inchikey", "AAAA-BBBB-N", 22),
]


def syn_df(spark):
    return spark.createDataFrame(SYNONYMS, "id_type string, identifier string, cid long")


def test_lookup_routes_and_pooling(spark):
    entries = roster_df(spark, ["1-11-1", "2-22-2", "3-33-3", "4-44-4", "9-99-9", " 2-22-2 "], id_type="CASRN")
    found = consensus.consensus_lookup(entries, syn_df(spark), records_df(spark))
    routes = {r["identifier"]: r["route"] for r in found.routes.collect()}
    assert routes == {"1-11-1": "direct", "2-22-2": "prefixed", "3-33-3": "direct", "4-44-4": "prefixed"}
    cids = {}
    for r in found.pooled.select("identifier", "cid").distinct().collect():
        cids.setdefault(r["identifier"], set()).add(r["cid"])
    assert cids == {"1-11-1": {11}, "2-22-2": {22}, "3-33-3": {33, 44}, "4-44-4": {44}}
    skipped = [(r["pos"], r["identifier"], r["reason"]) for r in found.skipped.collect()]
    assert skipped == [(5, "9-99-9", "not_found")]
    cells = {(r["identifier"], r["aid"]): r["value"] for r in consensus.consensus_cells_of(found).collect()}
    # Pooled compounds 33 and 44 disagree on assay 400.
    assert cells[("3-33-3", 400)] == 0
    assert cells[("3-33-3", 100)] == -1


def test_found_and_skipped_partition_the_roster(spark):
    entries = roster_df(spark, ["1-11-1", "x", "3-33-3", "", "9-99-9", "1-11-1"], id_type="cas")
    rows, skipped = consensus.consensus_matrix(entries, syn_df(spark), records_df(spark), 0)
    found_pos = {r["pos"] for r in rows.collect()}
    skip_pos = {r["pos"] for r in skipped.collect()}
    assert found_pos.isdisjoint(skip_pos)
    assert found_pos | skip_pos == {1, 2, 3, 5, 6}


def test_resolution_report(spark):
    entries = roster_df(spark, ["1-11-1", "2-22-2", "9-99-9", "1-11-1"], id_type="name")
    clean = roster.clean_roster(entries)
    rep = {r["identifier"]: (r["route"], r["n_cids"], r["n_records"], r["n_entries"])
           for r in lookup.resolution_report(roster.distinct_texts(clean), syn_df(spark), records_df(spark)).collect()}
    assert rep == {"1-11-1": ("direct", 1, 5, 2), "2-22-2": ("prefixed", 1, 6, 1), "9-99-9": ("skipped", 0, 0, 1)}


def test_other_types_find_nothing_and_cid_digits_only(spark):
    entries = roster_df(spark, ["11", "011", "1e1", "-11"], id_type="CID")
    found = consensus.consensus_lookup(entries, syn_df(spark), records_df(spark))
    assert sorted(r["identifier"] for r in found.routes.collect()) == ["011", "11"]
    odd = roster_df(spark, ["11"], id_type="other")
    assert consensus.consensus_lookup(odd, syn_df(spark), records_df(spark)).routes.count() == 0


def test_list_types(spark):
    df = spark.createDataFrame(
        [(1, 1, "a", " CasRN "), (2, 1, "b", "Canonical SMILES"), (3, 1, "c", "cid"), (3, 2, None, "cid"), (4, 1, "d", "Foo")],
        "list_id long, pos long, identifier string, id_type string",
    )
    got = {r["list_id"]: (r["id_type"], r["bulk_accepted"], r["n_entries"]) for r in roster.list_types(df).collect()}
    assert got == {1: ("name", False, 1), 2: ("smiles", False, 1), 3: ("cid", True, 2), 4: ("foo", False, 1)}
