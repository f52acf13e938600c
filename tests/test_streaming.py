"""Streaming jobs: final state equals the batch job, and restarts resume exactly."""

import datetime as dt

from pyspark.sql import functions as F

from assay_matrix.operators import counts, replicates
from assay_matrix.streaming import cells
from assay_matrix.streaming.upsert import FileCellTable
from tests.fixtures import RECORD_SCHEMA

T0 = dt.datetime(2025, 3, 1)


def deliveries(spark):
    # Three delivery files; file 2 arrives twice and file 3 is late. Invented rows.
    rows = []
    files = {1: [(11, 100, "Active"), (11, 100, "Inactive"), (22, 100, "Inactive")],
             2: [(22, 200, "Probe"), (None, 200, "Active"), (33, 100, "Active")],
             3: [(11, 200, "Inactive"), (44, 300, None), (22, 100, "Inactive")]}
    for b, recs in files.items():
        for line, (cid, aid, out) in enumerate(recs, start=1):
            rows.append((aid, 1, cid, out, None, None, None, b, line, T0 + dt.timedelta(days=b)))
    return spark.createDataFrame(rows, RECORD_SCHEMA), files


def write_file(df, folder, batch, copy=0):
    # Delivery files land in one folder per delivery (batch_id=<n>); a copy
    # delivered again adds a second file there.
    df.filter(F.col("batch_id") == batch).drop("batch_id").coalesce(1).write.mode("append").parquet(
        f"{folder}/batch_id={batch}"
    )


def test_stream_resumes_and_matches_batch(spark, tmp_dir):
    recs, _ = deliveries(spark)
    src, store, ck = f"{tmp_dir}/in", f"{tmp_dir}/store", f"{tmp_dir}/ck"
    write_file(recs, src, 1)
    write_file(recs, src, 2)
    cells.run_bulk_cells(spark, src, store, ck, max_files_per_trigger=1)
    # Restart after a stop: the repeated and the late file arrive now.
    write_file(recs, src, 2, copy=1)
    write_file(recs, src, 3)
    t = cells.run_bulk_cells(spark, src, store, ck, max_files_per_trigger=1)
    all_rows = recs.unionByName(recs.filter("batch_id = 2"))
    want = replicates.merge_replicates(replicates.with_codes(replicates.keyed(all_rows)), "max")
    assert sorted(map(tuple, t.current().collect())) == sorted(map(tuple, want.collect()))

    cons = cells.run_consensus_cells(spark, src, f"{tmp_dir}/cons", f"{tmp_dir}/ck2", 2).current()
    n = {(r["cid"], r["aid"]): (r["value"], r["n_records"]) for r in cons.collect()}
    assert n[(11, 100)] == (0, 2) and n[(22, 200)] == (0, 2) and n[(22, 100)] == (-1, 2)
    cnt = cells.run_active_counts(spark, src, f"{tmp_dir}/cnt", f"{tmp_dir}/ck3", 1).current()
    want_c = counts.count_any_actives(want)
    assert {r["aid"]: r["n_active"] for r in cnt.collect()} == {r["aid"]: r["n_active"] for r in want_c.collect()}


def test_upsert_by_file_applies_each_file_once_in_any_order(spark, tmp_dir):
    recs, _ = deliveries(spark)
    a = FileCellTable(spark, f"{tmp_dir}/a")
    for b in (1, 2, 3, 2):
        a.apply(recs.filter(F.col("batch_id") == b))
    b_tab = FileCellTable(spark, f"{tmp_dir}/b")
    b_tab.apply(recs.filter("batch_id in (3, 2)"))
    b_tab.apply(recs)
    ra = sorted(map(tuple, a.current().collect()))
    rb = sorted(map(tuple, b_tab.current().collect()))
    assert ra == rb
    got = {(r[0], r[1]): r for r in ra}
    assert got[(11, 100)][2:5] == (1.0, True, 1)
    assert got[(22, 100)][4] == 3
    assert sorted(r["batch_id"] for r in a.applied_files().collect()) == [1, 2, 3]


def test_compaction_keeps_the_table(spark, tmp_dir):
    from assay_matrix.streaming.store import EpochTable

    t = EpochTable(spark, f"{tmp_dir}/t", ("k",), "k long, v double")
    t.write_epoch(spark.createDataFrame([(1, 1.0), (2, 2.0)], "k long, v double"), 0)
    t.write_epoch(spark.createDataFrame([(2, 5.0)], "k long, v double"), 1)
    before = sorted(map(tuple, t.current().collect()))
    assert t.compact() == 1 and set(t.snapshots()) == {1}
    assert sorted(map(tuple, t.current().collect())) == before == [(1, 1.0), (2, 5.0)]
    t.write_epoch(spark.createDataFrame([(3, 3.0)], "k long, v double"), 2)
    assert sorted(map(tuple, t.current().collect())) == [(1, 1.0), (2, 5.0), (3, 3.0)]
    assert t.history().select("_epoch").distinct().count() == 2


def test_a_stop_between_cells_and_file_list_loses_nothing(spark, tmp_dir, monkeypatch):
    """Whichever of the two runs of cells sorts first."""
    from assay_matrix.streaming import store
    from assay_matrix.streaming.upsert import FileCellTable

    schema = "batch_id long, cid long, aid long, outcome string, retrieved_at timestamp"
    first = spark.createDataFrame([(1, 1, 5, "Active", T0)], schema)
    both = spark.createDataFrame([(1, 1, 5, "Active", T0), (2, 2, 5, "Inactive", T0)], schema)
    for n, names in enumerate((["a", "b", "c"], ["b", "a", "c"])):
        runs = iter(names)
        monkeypatch.setattr(store.uuid, "uuid4", lambda runs=runs: type("Run", (), {"hex": next(runs)}))
        table = FileCellTable(spark, f"{tmp_dir}/{n}")
        table.cells.write_epoch(spark.createDataFrame([(1, 5, 1.0, True, 1, T0)], "cid long, aid long, value double, any_active boolean, last_file long, updated_at timestamp"), 0)
        assert table.current().count() == 0 and first.count() == 1
        table.apply(both)
        assert sorted((r.cid, r.value) for r in table.current().collect()) == [(1, 1.0), (2, -1.0)]


def test_response_stream_quarantines_and_keeps_latest(spark, tmp_dir):
    from assay_matrix.streaming.responses import RESPONSE_SCHEMA, run_response_status

    # Invented responses: a retry after a transport failure, a ragged body, a not-found.
    rows = [
        (1, 1, " 11 ", "cid", 1, None, None, T0),
        (2, 1, "11", "cid", 1, 200, "AID,CID,Bioactivity Outcome\n5,11,Active\n", T0 + dt.timedelta(hours=1)),
        (3, 1, "12", "cid", 1, 200, "AID,Bioactivity Outcome\n5,Active,extra\n", T0 + dt.timedelta(hours=2)),
        (4, 2, "x", "name", 1, 404, "Status: 404\n", T0 + dt.timedelta(hours=3)),
    ]
    df = spark.createDataFrame(rows, RESPONSE_SCHEMA)
    src = f"{tmp_dir}/resp"
    df.filter("request_id <= 2").coalesce(1).write.parquet(f"{src}/a")
    df.filter("request_id > 2").coalesce(1).write.parquet(f"{src}/b")
    t = run_response_status(spark, f"{src}/*", f"{tmp_dir}/eff", f"{tmp_dir}/quarantine", f"{tmp_dir}/ck", 1)
    got = {(r["list_id"], r["identifier"], r["attempt"]): (r["request_id"], r["class"]) for r in t.current().collect()}
    assert got == {(1, "11", 1): (2, "ok"), (1, "12", 1): (3, "malformed"), (2, "x", 1): (4, "not_found")}
    q = spark.read.parquet(f"{tmp_dir}/quarantine").collect()
    assert [(r["request_id"], r["identifier"]) for r in q] == [(3, "12")]
    assert "fields" in q[0]["detail"]


def test_a_merge_writes_only_the_new_files_cells(spark, tmp_dir):
    recs, files = deliveries(spark)
    table = FileCellTable(spark, f"{tmp_dir}/t")
    for b in (1, 3):
        table.apply(recs.filter(F.col("batch_id") == b))
    written = table.cells.history().groupBy("_epoch").count().collect()
    assert {r["_epoch"]: r["count"] for r in written} == {0: 2, 1: len(files[3])}
    before = sorted(map(tuple, table.current().collect()))
    table.cells.compact()
    assert sorted(map(tuple, table.cells.current().collect())) == before


def test_streams_keep_no_state(spark, tmp_dir):
    import os

    recs, _ = deliveries(spark)
    for b in (1, 2):
        write_file(recs, f"{tmp_dir}/in", b)
    for n, run in enumerate((cells.run_bulk_cells, cells.run_consensus_cells, cells.run_active_counts)):
        run(spark, f"{tmp_dir}/in", f"{tmp_dir}/store{n}", f"{tmp_dir}/ck{n}", 1)
        assert "commits" in os.listdir(f"{tmp_dir}/ck{n}") and "state" not in os.listdir(f"{tmp_dir}/ck{n}")
