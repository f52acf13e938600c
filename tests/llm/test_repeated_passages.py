import hashlib
import random

import pytest

from assay_matrix.llm import repeated_passages
from assay_matrix.llm.repeated_passages import LENGTH, remove_repeats


def brute_force(rows):
    """The same, string by string."""
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - LENGTH + 1):
            string = data[i : i + LENGTH]
            if string in seen:
                gone[i : i + LENGTH] = [True] * LENGTH
            seen.add(string)
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    return out


def made_up_rows(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 9)))
    passages = [" ".join(word() for _ in range(rng.randint(5, 80))) for _ in range(12)]
    rows = []
    for doc_id in rng.sample(range(10_000), 150):
        parts = []
        for _ in range(rng.randint(0, 6)):
            p = rng.choice(passages)
            if rng.random() < 0.5:
                words = p.split()
                words[rng.randrange(len(words))] = word()
                p = " ".join(words)
            parts += [p, " ".join(word() for _ in range(rng.randint(0, 20)))]
        rows.append((doc_id, "".join(parts)))
    rows += [(20_000, None), (20_001, ""), (20_002, "x" * 700), (20_003, "x" * 99), (20_004, "x" * 100), (20_005, "ab " * 300)]
    return rows + [(20_006, rows[0][1]), (20_007, rows[0][1])]


@pytest.mark.parametrize("large", [repeated_passages.LARGE_BUCKET, 1])
def test_equals_brute_force(spark, monkeypatch, large):
    monkeypatch.setattr(repeated_passages, "LARGE_BUCKET", large)
    rows = made_up_rows(large)
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert sorted((*r[:4], bytes(r[4])) for r in got) == sorted(brute_force(rows))


def test_repeated_and_absent_ids(spark):
    rows = [(None, "q" * 150), (3, "q" * 120), (3, "z" * 130), (1, "z" * 130), (1, None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_removed int")
    key = lambda r: (r[0] or 0, r[1], r[4])
    got = [(*r[:4], bytes(r[4])) for r in remove_repeats(docs).collect()]
    assert sorted(got, key=key) == sorted(brute_force(rows), key=key)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_report_hashes_what_is_left(spark, tmp_dir):
    text = " ".join(map(str, range(60)))
    spark.createDataFrame([(1, text), (2, text + "!")], "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    got = {r.doc_id: r for r in repeated_passages.repeated_passages(spark, tmp_dir).collect()}
    assert got[1].kept_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert (got[2].n_removed, got[2].n_spans, got[2].kept_sha256) == (len(text), 1, hashlib.sha256(b"!").hexdigest())
