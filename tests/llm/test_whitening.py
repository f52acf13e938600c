import math
import os

import numpy as np

from assay_matrix.llm.whitening import COMPONENTS, whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, n int, key string, x int"


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], 1, "k", 2) for i, v in rows], SCHEMA)


def usable(rows):
    return [(i, v) for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]


def plain(rows, components):
    """Whole numbers, deviations, and whitened values by NumPy on all rows at once."""
    x = np.floor(64 * np.array([np.float32(v) for _, v in rows], np.float64)).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(0)
    centred = (n * x - total) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    deviations = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(r, total, strict=True)) for r in x]
    return deviations, centred @ directions / np.sqrt(values), values / np.trace(centred.T @ centred / n)


def odd_and_repeated(seed, n=300, width=6):
    rng = np.random.default_rng(seed)
    distinct = rng.normal(0, np.arange(1, width + 1), (n, width))
    rows = [(i, distinct[i % 40 if i % 3 else i].tolist()) for i in range(n)]
    return rows + [(None, distinct[0].tolist()), (5, distinct[1].tolist()), (900, None), (901, [1.0] * (width - 1) + [None]), (902, [math.nan] * width), (903, [math.inf] * width)]


def test_equals_a_plain_solution(spark):
    rows = odd_and_repeated(3)
    got = whiten(vectors(spark, rows), 4).collect()
    used = usable(rows)
    deviations, values, explained = plain(used, 4)
    order = lambda found: sorted(found, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    want = order((i, d, w) for (i, _), d, w in zip(used, deviations, values.tolist(), strict=True))
    found = order((r.vec_id, r.deviation, r.whitened) for r in got)
    assert [f[:2] for f in found] == [w[:2] for w in want]
    a, b = (np.array([r[2] for r in side]) for side in (found, want))
    assert np.allclose(a * np.sign((a * b).sum(0)), b, atol=1e-9)
    assert np.allclose(got[0].explained, explained, rtol=1e-9)
    assert {r.n for r in got} == {len(used)} and max(r.identity_error for r in got) < 1e-9


def test_copies_may_count_once(spark):
    rows = [(i, v) for i, v in odd_and_repeated(4) if i is not None and i < 900]
    distinct = list({tuple(np.floor(64 * np.float32(v))): (i, v) for i, v in rows}.values())
    whole, once = ({r.vec_id: np.abs(r.whitened) for r in whiten(vectors(spark, data), 3, weigh_copies=w).collect()} for data, w in ((rows, False), (distinct, True)))
    assert all(np.allclose(whole[i], once[i]) for i in once)


def test_odd_tables(spark):
    assert whiten(vectors(spark, [])).collect() == []
    assert whiten(vectors(spark, [(1, None), (2, [math.nan])])).collect() == []
    assert whiten(vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect() == []
    assert whiten(vectors(spark, [(1, []), (2, [])])).collect() == []
    # One entry never changes, one row is too short, and huge entries leave no exact deviation.
    got = whiten(vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 3.0]), (3, [7.0]), (4, [1.0, 1e30])])).collect()
    assert sorted(r.vec_id for r in got) == [1, 2, 4] and all(len(r.whitened) == 1 for r in got)
    assert {r.vec_id: r.deviation for r in got}[4] is None


def test_stored_embeddings(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    used = usable(rows)
    got = whitened_embeddings(spark, folder).collect()
    assert sorted((r.vec_id, r.component) for r in got) == sorted((i, c) for i, _ in used for c in range(1, COMPONENTS + 1))
    deviations = dict(zip((i for i, _ in used), plain(used, COMPONENTS)[0], strict=True))
    assert all(r.deviation == deviations[r.vec_id] for r in got) and max(r.identity_error for r in got) < 1e-9
