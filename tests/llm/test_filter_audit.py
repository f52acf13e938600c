import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from assay_matrix.llm.filter_audit import check_documents, filter_interactions, filter_report, removal_steps

from .samples import empty_docs, made_up_text, odd_docs

NUMBERS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failed_rules(rows):
    """The letters that each (doc_id, text) fails, by plain rules."""
    first = {}
    for doc_id, text in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield "".join(letter for letter, fails in {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": re.search(r"[#$%&*|]", text),
            "E": doc_id is not None and first[text] < doc_id,
        }.items() if fails)


def applied_in_turn(docs):
    """The report by filtering for each order; ``docs`` holds part, failed letters, good and toxic."""
    out = {}
    for part in {d[0] for d in docs}:
        total = Counter()
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[0] == part]
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                failing = [d for d in docs if d[0] == part and f in d[1]]
                out[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), sum(d[1] == f for d in failing), sum(d[2] for d in gone), sum(d[3] for d in gone)]
                total[f] += len(gone)
        for order in permutations("ABCDE"):
            for step, f in enumerate(order, 1):
                out[part, "".join(order), step].append(total[f])
    return out


def test_report_equals_filtering_in_every_order(spark, tmp_dir):
    import random

    rng = random.Random(11)
    texts = [None, "", "Ab Cd # x", "a " * 300, "A " * 250, made_up_text(rng, 220), made_up_text(rng, 230) + " $", made_up_text(rng, 5), "x" * 500]
    docs = [(i, rng.choice(texts), rng.choice(["a", "b", None, ""])) for i in range(120)] + [(7, texts[5], "a"), (7, texts[5], "a")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 120, 2)]
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    good, toxic = ({r[0] for r in labels if r[i] == 1} for i in (1, 2))
    rows = [(s or "", f, i in good, i in toxic) for (i, _, s), f in zip(docs, failed_rules([d[:2] for d in docs]), strict=True)]
    report = filter_report(spark, tmp_dir).collect()
    assert {(r.part, r.filter_order, r.step): [r[c] for c in NUMBERS] for r in report} == applied_in_turn(rows)
    assert len(report) == 600 * 3


def test_rules_on_odd_rows(spark):
    docs = odd_docs(spark)
    found = Counter((r.doc_id, "".join(c for c in "ABCDE" if r[c])) for r in check_documents(docs).collect())
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert found == Counter((i, f) for (i, _), f in zip(rows, failed_rules(rows), strict=True))


def test_general_interface(spark):
    rows = spark.createDataFrame([("p", True, None), ("p", False, True), ("p", True, True), (None, False, False)], "place string, short boolean, dull boolean")
    got = {(r.part, r.filter_order, r.filter): (r.removed, r.redundant, r.unique_fails, r.shapley) for r in filter_interactions(rows, ["short", "dull"], "place").collect()}
    assert got["p", "short,dull", "short"] == (2, 0, 1, 3) and got["p", "short,dull", "dull"] == (1, 1, 1, 3)
    assert got[None, "dull,short", "dull"] == (0, 0, 0, 0)
    assert filter_interactions(rows.limit(0), ["short", "dull"], "place").collect() == []
    with pytest.raises(ValueError):
        filter_interactions(rows, list("abcdefgh"), "place")


def test_empty_table(spark):
    assert check_documents(empty_docs(spark)).collect() == []


def test_removal_steps():
    positions = np.array([[0, 1, 2], [2, 1, 0]])
    assert removal_steps(np.array([[True, False, True], [False, False, False]]), positions).tolist() == [[0, 0], [3, 3]]
