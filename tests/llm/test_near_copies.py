import random
import re

import numpy as np
import pyarrow as pa

from assay_matrix.llm.components import SHARE, connected_components
from assay_matrix.llm.near_copies import dart_signatures, drop_near_copies, near_copy_classes, word_runs

from .samples import empty_docs, made_up_text, odd_docs


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def families(seed=3):
    rng = random.Random(seed)
    out = {}
    for base in range(12):
        words = made_up_text(rng, rng.randint(60, 200)).split()
        for _ in range(8):
            copy = list(words)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = made_up_text(rng, 1)
            out[len(out)] = " ".join(copy)
    return out


def test_classes_equal_those_of_all_pairs(spark):
    texts = families()
    sets = {i: runs(t) for i, t in texts.items()}
    root = {i: i for i in texts}
    for i in texts:
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = {k: min(a, b) if r in (a, b) else r for k, r in root.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_copy_classes(docs).collect()} == root
    assert len(set(root.values())) > 12
    assert {r.doc_id for r in drop_near_copies(docs).collect()} == set(root.values())


def template_pages(size=17):
    """Made-up pages of one template: 2i and 2i + 1 have similarity 0.81, any others 0.79 to 0.80.

    Each page has ten words of its own. Their places are points of a line, so
    two pages change the same place once at most; only a pair has the same word there.
    """
    template = [f"w{i}" for i in range(50 * size + 4)]
    out = []
    for start in range(size):
        for slope in range(size - 1):
            words = list(template)
            for j in range(10):
                page = slope // 2 if j == 0 else f"{slope}x{j}"
                words[5 * (j * size + (start + slope * j) % size) + 4] = f"p{start}x{page}"
            out.append((len(out), " ".join(words)))
    return out


def test_pairs_among_pages_of_one_template(spark, monkeypatch):
    pages = template_pages()
    docs = spark.createDataFrame(pages, "doc_id long, text string")
    expected = {i: i - i % 2 for i, _ in pages}
    assert {r.doc_id: r.class_id for r in near_copy_classes(docs).collect()} == expected
    monkeypatch.setattr("assay_matrix.llm.near_copies.BLOCK", 20_000)
    assert {r.doc_id: r.class_id for r in near_copy_classes(docs).collect()} == expected


def test_cut_buckets_give_the_same_classes(spark, monkeypatch):
    monkeypatch.setattr("assay_matrix.llm.near_copies.LARGE_BUCKET", 10)
    monkeypatch.setattr("assay_matrix.llm.near_copies.HUGE_BUCKET", 30)
    docs = spark.createDataFrame(template_pages(), "doc_id long, text string")
    assert all(r.class_id == r.doc_id - r.doc_id % 2 for r in near_copy_classes(docs).collect())


def test_signatures_agree_as_often_as_the_sets():
    rng = random.Random(1)
    words = made_up_text(rng, 400).split()
    other = words[:330] + made_up_text(rng, 70).split()
    a, b = " ".join(words), " ".join(other)
    values = dart_signatures(*word_runs(pa.array([a, b]), False), 4000)
    alike = len(runs(a) & runs(b)) / len(runs(a) | runs(b))
    assert abs((values[0] == values[1]).mean() - alike) < 0.04
    assert np.isfinite(values).all()


def test_repeats_give_weight(spark):
    rows = [(1, "a b c d e f g"), (2, "a b c d e f g " * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    plain, weighted = (word_runs(pa.array([rows[1][1]]), r)[1][1] for r in (False, True))
    assert (plain, weighted) == (7, 59)
    assert len({r.class_id for r in near_copy_classes(docs, repeats=True).collect()}) == 2


def test_odd_rows(spark):
    docs = odd_docs(spark)
    classes = {(r.doc_id, r["class_id"]) for r in near_copy_classes(docs).collect()}
    assert {(1, 1), (2, 2), (3, 3), (4, 4), (6, 6), (7, 6), (8, 8), (9, 8), (None, None)} <= classes
    left = drop_near_copies(docs)
    assert left.schema == docs.schema
    assert left.filter("doc_id in (7, 9)").isEmpty() and left.filter("doc_id is null").count() == 2
    assert near_copy_classes(empty_docs(spark)).collect() == []


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(50, 51), (51, 50), (7, 7), (60, 50)]
    edges = spark.createDataFrame(edges, "a long, b long")
    for share in (SHARE, 5):
        found = {r.node: r.root for r in connected_components(edges, share).collect()}
        assert found == {i: 1 for i in range(2, 41)} | {51: 50, 60: 50}


def test_components_of_stars_and_random_links(spark, monkeypatch):
    monkeypatch.setattr("assay_matrix.llm.group_join.LARGEST", 3)
    rng = random.Random(8)
    edges = [(5, i) for i in range(100, 400)] + [(i, 900) for i in range(500, 700)]
    edges += [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(180)]
    root = {n: n for e in edges for n in e}
    for a, b in edges:
        a, b = root[a], root[b]
        if a != b:
            root = {k: min(a, b) if r in (a, b) else r for k, r in root.items()}
    edges = spark.createDataFrame(edges, "a long, b long")
    for share in (SHARE, 100):
        found = {r.node: r.root for r in connected_components(edges, share).collect()}
        assert found == {k: r for k, r in root.items() if k != r}


def test_components_of_a_small_graph_take_few_jobs(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)], "a long, b long")
    spark.sparkContext.setJobGroup("small-graph", "components of a small graph")
    connected_components(edges).collect()
    spark.sparkContext.setJobGroup("other", "")
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("small-graph")) < 12
