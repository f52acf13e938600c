"""Activity codes and replicate rules on hand-worked inputs."""

from pyspark.sql import functions as F

from assay_matrix.functions.codes import inclusive_code, strict_code
from assay_matrix.operators import counts, matrix, replicates
from assay_matrix.plans import quality
from tests.fixtures import as_map, records_df, roster_df

AIDS = (100, 200, 300, 400)


def vectors(cells, key="cid"):
    got = as_map(cells, (key, "aid"), "value")
    return {c: [got.get((c, a), 0) for a in AIDS] for c in sorted({k[0] for k in got})}


def test_codes(spark):
    labels = ["Active", "Inactive", "Probe", "Inconclusive", "Unspecified", None, "active", "Inactive ", "NA", ""]
    df = spark.createDataFrame([(x,) for x in labels], "outcome string")
    got = df.select("outcome", strict_code().alias("s"), inclusive_code().alias("i")).collect()
    s = [r["s"] for r in got]
    i = [r["i"] for r in got]
    assert s == [1, -1, 0, 0, 0, 0, 0, 0, 0, 0]
    assert i == [1, -1, 1, 0, 0, 0, 0, 0, 0, 0]


def test_bulk_reducers(spark):
    coded = replicates.with_codes(records_df(spark))
    mx = vectors(replicates.merge_replicates(coded, "max"))
    assert mx == {11: [1, 1, 1, 0], 22: [1, 0, 1, 0], 33: [-1, 1, 0, 0], 44: [0, 0, 0, -1]}
    mn = vectors(replicates.merge_replicates(coded, "min"))
    assert mn == {11: [-1, -1, 1, 0], 22: [1, -1, 1, 0], 33: [-1, 0, 0, 0], 44: [0, 0, 0, -1]}
    me = vectors(replicates.merge_replicates(coded, "mean"))
    assert me == {11: [0, 0, 1, 0], 22: [1, -0.5, 1, 0], 33: [-1, 0.5, 0, 0], 44: [0, 0, 0, -1]}


def test_any_active_counts_do_not_depend_on_reducer(spark):
    coded = replicates.with_codes(records_df(spark))
    for how in replicates.REDUCERS:
        c = as_map(counts.count_any_actives(replicates.merge_replicates(coded, how)), "aid", "n_active")
        assert c == {100: 2, 200: 2, 300: 2, 400: 0}, how


def test_first_outcome_keeps_null_label(spark):
    extra = [(17, 55, 100, None), (18, 55, 100, "Active")]
    f = as_map(replicates.first_outcome(records_df(spark, extra=extra)), ("cid", "aid"), "outcome")
    assert f[(55, 100)] is None
    assert f[(11, 100)] == "Active"


def test_conflicts_count_null_as_label(spark):
    got = replicates.replicate_conflicts(records_df(spark)).collect()
    assert sorted((r["cid"], r["aid"]) for r in got) == [(11, 100), (11, 200), (22, 200), (22, 300), (33, 200)]


def test_consensus_and_rule_as_written(spark):
    coded = replicates.with_codes(records_df(spark))
    agreeing = vectors(replicates.resolve_consensus(coded))
    assert agreeing == {11: [0, 0, 0, 0], 22: [1, 0, 0, 0], 33: [-1, 0, 0, 0], 44: [0, 0, 0, -1]}
    as_written = vectors(replicates.resolve_consensus_as_written(coded))
    # Compound 11's later records both say Inactive, so only assay 100 is checked.
    assert as_written == {11: [0, 1, 0, 0], 22: [1, 0, 0, 0], 33: [-1, 0, 0, 0], 44: [0, 0, 0, -1]}
    positive = as_map(counts.count_resolved_actives(replicates.resolve_consensus(coded)), "aid", "n_active")
    assert positive == {100: 1, 200: 0, 300: 0, 400: 0}


def test_first_label_rule_with_strict_codes(spark):
    f = replicates.first_outcome(records_df(spark)).withColumn("value", strict_code("outcome"))
    assert vectors(f) == {11: [1, 1, 0, 0], 22: [1, -1, 1, 0], 33: [-1, 1, 0, 0], 44: [0, 0, 0, -1]}


def test_summary_reducers(spark):
    s = replicates.replicate_summary(replicates.with_codes(records_df(spark))).filter("cid = 22 and aid = 200").first()
    assert (s["n_records"], s["min"], s["max"], s["total"], s["mean"], s["median"]) == (2, -1.0, 0.0, -1.0, -0.5, -0.5)
    assert (s["first"], s["last"], s["n_distinct"]) == (-1.0, 0.0, 2)
    one = replicates.replicate_summary(replicates.with_codes(records_df(spark))).filter("cid = 44").first()
    assert one["std"] is None and one["variance"] is None


def test_restrict_assays(spark):
    r = records_df(spark)
    assert matrix.restrict_assays(r, ["100", " 400 "]).count() == 7
    assert matrix.restrict_assays(r, []).count() == 16
    assert matrix.restrict_assays(r, None).count() == 16
    ids = spark.createDataFrame([("100",), ("400",)], "aid string")
    assert matrix.restrict_assays(r, ids).count() == 7


def test_dump_wide_alignment_counts_unlisted(spark):
    r = records_df(spark)
    coded = replicates.with_codes(r)
    cells = replicates.merge_replicates(coded, "max")
    kept = counts.kept_assays(counts.count_any_actives(cells), 2)
    entries = roster_df(spark, ["33", "99", "11", "33"]).withColumn("cid", F.col("identifier").cast("long"))
    rows = matrix.dense_rows(entries, kept, cells, cell_key=("cid",), group=())
    got = {}
    for x in rows.collect():
        got.setdefault(x["pos"], {})[x["aid"]] = x["value"]
    assert got == {
        1: {100: -1, 200: 1, 300: 0},
        2: {100: 0, 200: 0, 300: 0},
        3: {100: 1, 200: 1, 300: 1},
        4: {100: -1, 200: 1, 300: 0},
    }


def test_dense_rows_are_made_after_the_last_shuffle(spark):
    entries = spark.range(50).selectExpr("1L list_id", "id pos", "id cid")
    kept = spark.range(400).selectExpr("1L list_id", "id aid")
    cells = spark.range(50).selectExpr("1L list_id", "id cid", "id * 9 aid", "1D value")
    for group, key in ((), ("cid",)), (("list_id",), ("list_id", "cid")):
        rows = matrix.dense_rows(entries, kept, cells, cell_key=key, group=group)
        assert rows.count() == 50 * 400 and {(r.cid, r.aid) for r in rows.filter("value = 1").collect()} == {(n, 9 * n) for n in range(50) if 9 * n < 400}
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert "Join" not in plan[: plan.index("Generate explode")]


def test_pivot_and_transpose_round_trip(spark):
    cells = replicates.merge_replicates(replicates.with_codes(records_df(spark)), "max")
    cells = cells.withColumn("identifier", F.col("cid").cast("string"))
    wide = matrix.pivot_matrix(cells, ["identifier"], list(AIDS))
    assert wide.filter("identifier = '44'").first()["400"] == -1.0
    aligned = matrix.align_vectors(cells, ["11", "22", "33", "44"])
    back = matrix.transpose_matrix(aligned)
    again = matrix.pivot_matrix(back, ["identifier"], list(AIDS))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, wide.select(again.columns).collect()))


def test_label_counts_use_more_tasks_for_more_records(spark):
    rows = [(c, a, label) for c in range(20) for a in range(5) for label in ("Active", None, "Active", "active")[: 1 + c % 4]]
    records = spark.createDataFrame(rows, "cid long, aid long, outcome string")
    few, many = (replicates.label_counts(records, rows_per_task=n) for n in (len(rows), 10))
    assert many.rdd.getNumPartitions() == len(rows) // 10 > few.rdd.getNumPartitions()
    expected = {(c, a): (1 + c % 4, (1, 2, 2, 3)[c % 4]) for c in range(20) for a in range(5)}
    for counted in (few, many):
        assert {(r.cid, r.aid): (r.n_records, r.n_labels) for r in counted.collect()} == expected


def test_conflict_rates_shuffle_the_records_once(spark, tmp_dir):
    rows = [(1, 7, "Active"), (1, 7, None), (2, 7, "Active"), (2, 7, "Active"), (3, 7, "Probe"), (None, 7, "Probe"), (3, 8, None)]
    spark.createDataFrame(rows, "cid long, aid long, outcome string").write.parquet(f"{tmp_dir}/assay_results.parquet")
    rates = quality.assay_conflict_rates(spark, tmp_dir)
    assert sorted(map(tuple, rates.collect())) == [(7, 3, 2, 1), (8, 1, 0, 0)]
    plan = rates._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange hashpartitioning(cid") == 1
