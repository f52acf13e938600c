import random

from corpus_pipeline import STAGES, run

from .samples import empty_docs, made_up_text, odd_docs


def store(spark, folder, docs, labels=()):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    passage = made_up_text(random.Random(77), 30)
    spark.createDataFrame([(1, passage), (None, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return passage


def test_each_stage_takes_out_what_it_should(spark, tmp_dir):
    rng = random.Random(4)
    good = [made_up_text(rng, 120) for _ in range(120)]
    rows = list(enumerate(good)) + [(200 + i, "$$ ## %% " * 30 + str(i)) for i in range(60)]
    rows += [(300, good[0]), (301, good[1] + " one more"), (302, f"{good[2]} {made_up_text(random.Random(77), 30)}")]
    labels = [(i, int(not 200 <= i < 300), 0) for i, _ in rows]
    docs = spark.createDataFrame([(i, t, "site") for i, t in rows], "doc_id long, text string, source string")
    store(spark, tmp_dir, docs, labels)
    left = docs
    kept = []
    for _, stage in STAGES[:-1]:
        left = stage(spark, left, tmp_dir)
        assert left.columns == docs.columns
        kept.append({r.doc_id for r in left.collect()})
    assert kept[0] == {i for i, _ in rows if not 200 <= i < 300}
    assert kept[0] - kept[1] == {0}  # of equal texts the last one stays
    assert kept[1] - kept[2] == {301}  # nearly the text of 1
    assert kept[2] - kept[3] == {302}  # holds the benchmark's passage
    packed = run(spark, tmp_dir).groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).collect()
    assert {r.doc_id for r in packed} == kept[3] and all(r["sum(length)"] == r["max(doc_tokens)"] for r in packed)


def test_odd_and_empty_tables(spark, tmp_dir):
    store(spark, f"{tmp_dir}/odd", odd_docs(spark))
    left = {r.doc_id for r in run(spark, f"{tmp_dir}/odd").select("doc_id").collect()}
    assert {7, 9, 11} <= left and not {6, 8} & left  # of equal texts the last one stays
    store(spark, f"{tmp_dir}/empty", empty_docs(spark))
    assert run(spark, f"{tmp_dir}/empty").collect() == []
