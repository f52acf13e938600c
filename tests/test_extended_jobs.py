"""Jobs on whole small tables, against plain Python."""

import os
import statistics
from collections import defaultdict

import pytest

from assay_matrix.operators import matrix
from assay_matrix.plans import records, responses


@pytest.fixture(params=["sf0.001", "odd"])
def folder(data_dir, request):
    return os.path.join(data_dir, request.param)


def code(label):
    return {"Active": 1, "Probe": 1, "Inactive": -1}.get(label, 0)


def test_all_reducers_on_every_record(spark, folder):
    pairs = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/assay_results.parquet").filter("cid is not null").collect():
        pairs[r.cid, r.aid].append((r.batch_id, r.line_no, code(r.outcome)))
    rows = records.annotate_replicates_all_reducers(spark, folder).collect()
    assert len(rows) == sum(map(len, pairs.values()))
    for r in rows:
        codes = [c for _, _, c in sorted(pairs[r.cid, r.aid])]
        assert (r.n_records, r.n_distinct, r.min, r.max, r.total) == (len(codes), len(set(codes)), min(codes), max(codes), sum(codes))
        assert (r["first"], r["last"], r.median) == (codes[0], codes[-1], statistics.median(codes))
        assert r.std is None if len(codes) == 1 else r.variance == pytest.approx(statistics.variance(codes))


def test_label_audit_and_pending_lookups(spark, folder):
    ok = responses.response_records(spark, folder).collect()
    want = defaultdict(int)
    for r in ok:
        if r.outcome not in ("Active", "Inactive", "Inconclusive", "Unspecified", "Probe"):
            want[r.list_id, r.outcome] += 1
    assert {(r.list_id, r.outcome): r.n_rows for r in responses.response_label_audit(spark, folder).collect()} == want

    texts = {(r.list_id, r.identifier) for r in responses._clean_entries(spark, folder).collect()}
    latest = {(r.list_id, r.identifier, r.attempt): r["class"] for r in responses.effective(responses.classified(spark.read.parquet(f"{folder}/assay_responses.parquet"))).collect()}
    rows = responses.pending_lookups(spark, folder).collect()
    assert len({(r.list_id, r.identifier) for r in rows}) == len(rows)
    assert {(r.list_id, r.identifier) for r in rows if r.attempt == 1} == {t for t in texts if latest.get((*t, 1)) not in ("ok", "not_found")}
    for r in rows:
        assert r.reason == latest.get((r.list_id, r.identifier, r.attempt), "new")
        assert r.request_text == ("CAS-" if r.attempt == 2 else "") + r.identifier


def test_an_empty_list_keeps_every_record(spark):
    df = spark.createDataFrame([(1,), (2,)], "aid long")
    for aids in (None, [], df.limit(0), spark.createDataFrame([(" ",)], "aid string")):
        assert matrix.restrict_assays(df, aids).count() == 2
