import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from assay_matrix.llm.exact_copies import drop_copies, frequent_digests, mark_copies

from .samples import empty_docs, odd_docs, odd_rows


@pytest.mark.parametrize("counters", [1, 3, 1000])
def test_marks_and_drops_as_plain_grouping_does(spark, counters):
    rows = odd_rows() + [(100 + i, f"text {i % 7 if i % 3 else 0}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    want = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        for n, i in enumerate(sorted(ids, key=lambda i: -1 if i is None else i, reverse=True)):
            want.append((i, keep, len(ids), n == 0, digest))
    order = lambda r: tuple(map(str, r))
    assert sorted((tuple(r) for r in mark_copies(docs, counters).collect()), key=order) == sorted(want, key=order)
    left = drop_copies(docs, counters).collect()
    assert sorted(str(r.doc_id) for r in left) == sorted(str(w[0]) for w in want if w[3])


def test_frequent_texts_are_found_in_any_split(spark):
    rows = [("common",)] * 300 + [(f"rare {i}",) for i in range(700)]
    found = frequent_digests(spark.createDataFrame(rows, "digest string").withColumn("doc_id", F.monotonically_increasing_id()).repartition(13), 4).collect()
    assert [(r.digest, r.group_size) for r in found] == [("common", 300)]


def test_other_columns_stay(spark):
    docs = odd_docs(spark)
    left = drop_copies(docs)
    assert left.schema == docs.schema and left.count() == 8
    assert mark_copies(empty_docs(spark)).collect() == drop_copies(empty_docs(spark)).collect() == []
