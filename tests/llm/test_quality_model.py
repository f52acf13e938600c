import os
import random

from pyspark.sql import functions as F

from assay_matrix.llm.quality_model import _isotonic, fit_quality, quality_score, quality_scores, with_statistics

from .samples import empty_docs, made_up_text, odd_docs, odd_rows


def test_held_out_documents_are_told_apart(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality_scores(spark, folder).filter("held_out").join(labels, "doc_id").filter("quality is not null").select("score", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    above = sum((g > b) + (g == b) / 2 for g in good for b in bad) / len(good) / len(bad)
    assert above > 0.98
    assert sum(s >= 0.3 for s in good) > 0.99 * len(good) and sum(s < 0.3 for s in bad) > 0.9 * len(bad)


def test_odd_rows_and_few_labels(spark):
    rng = random.Random(2)
    rows = [(made_up_text(rng, 40), 1) for _ in range(60)] + [("$$$ " * 40, 0), (None, None), ("", 0)] * 20
    docs = odd_docs(spark)
    for labelled in (rows, rows[:3], []):
        model = fit_quality(with_statistics(spark.createDataFrame(labelled, "text string, label int"), "label"))
        scores = docs.select(quality_score(model).alias("s")).collect()
        assert len(scores) == len(odd_rows()) and all(0 <= r.s <= 1 for r in scores)
        assert empty_docs(spark).select(quality_score(model)).collect() == []


def test_isotonic_means():
    assert list(_isotonic([0, 2, 0, 3], [1, 2, 2, 3])) == [0, 0.5, 0.5, 1]
