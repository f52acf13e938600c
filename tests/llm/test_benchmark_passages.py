import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from assay_matrix.llm import benchmark_passages
from assay_matrix.llm.benchmark_passages import benchmark_matches, cut_passages, drop_contaminated, words_hit

from .samples import empty_docs, made_up_text, odd_docs, odd_rows


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    words, hit, found = split(text), set(), set()
    for item_id, item in items:
        item = split(item)
        n = min(10, len(item))
        windows = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(item_id)
    return len(words), len(hit), sorted(i for i in found if i is not None)


def made_up_tables():
    rng = random.Random(9)
    items = [(i, made_up_text(rng, rng.randint(3, 40))) for i in range(30)] + [(30, None), (31, ""), (32, "one two"), (None, "an item with no id"), (0, None)]
    docs = odd_rows() + [(99, "See an item, with NO id!")]
    for i in range(100, 160):
        parts = [made_up_text(rng, rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            words = rng.choice(items[:30])[1].upper().split()
            a = rng.randrange(len(words))
            parts += [", ".join(words[a : a + rng.randint(5, 25)]), made_up_text(rng, rng.randint(0, 5))]
        docs.append((i, " - ".join(parts)))
    return docs, items


@pytest.mark.parametrize("sent_bytes", [benchmark_passages.SENT_BYTES, 1000])
def test_equals_brute_force(spark, monkeypatch, sent_bytes):
    monkeypatch.setattr(benchmark_passages, "SENT_BYTES", sent_bytes)
    rows, items = made_up_tables()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_matches(docs, benchmark)
    got = found.select("row.text", "matches.n_words", words_hit(F.col("matches.runs")).alias("n"), "matches.items").collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.n, list(r["items"])) == brute_force(r.text, items)
    clean = drop_contaminated(docs, benchmark).collect()
    assert len(clean) == sum(brute_force(t, items)[1] == 0 for _, t in rows)
    for r in cut_passages(docs.filter("doc_id >= 99"), benchmark).collect():
        before = dict(rows)[r.doc_id]
        assert len(split(r.text)) <= len(split(before)) - brute_force(before, items)[1]


def test_false_alarms_of_a_full_bitmap_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(benchmark_passages, "SENT_BYTES", 0)
    monkeypatch.setattr(benchmark_passages, "BITMAP_BITS", 7)
    rows, items = made_up_tables()
    docs = spark.createDataFrame(rows + rows[20:40] * 3, "doc_id long, text string")
    found = benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = found.groupBy("row.doc_id", "row.text", "matches.items").count().filter("doc_id >= 99").collect()
    assert {r.doc_id: list(r["items"]) for r in got} == {i: brute_force(t, items)[2] for i, t in rows if (i or 0) >= 99}
    assert sum(r["count"] for r in got) == sum((i or 0) >= 99 for i, _ in rows + rows[20:40] * 3)


@pytest.mark.parametrize("sent_bytes", [benchmark_passages.SENT_BYTES, 0])
def test_report_lists_items(spark, tmp_dir, monkeypatch, sent_bytes):
    monkeypatch.setattr(benchmark_passages, "SENT_BYTES", sent_bytes)
    spark.createDataFrame([(1, "see One, two!"), (2, "one three"), (3, None)], "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(10, "one two"), (9, "two"), (8, "four")], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    got = {r.doc_id: r for r in benchmark_passages.benchmark_overlap(spark, tmp_dir).collect()}
    assert got[1][1:] == (3, 2, 2, hashlib.sha256(b"10,9").hexdigest(), True)
    assert [got[i][1:] for i in (2, 3)] == [(n, 0, 0, hashlib.sha256(b"").hexdigest(), False) for n in (2, 0)]


def test_other_columns_stay(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = odd_docs(spark)
    assert drop_contaminated(docs, none).schema == docs.schema and drop_contaminated(docs, none).count() == docs.count()
    assert drop_contaminated(empty_docs(spark), none).collect() == []
