"""Score text quality with a kernel model over document statistics.

A document is described by shares of character classes and by how its words
repeat. Random Fourier features turn these few numbers into many cosines whose
inner products approximate a Gaussian kernel, so a linear ridge model on them
acts as a kernel machine. Its normal equations are sums over rows: each task
adds up its own rows and Spark adds up the tasks. Isotonic regression on rows
kept from the fit then turns raw scores into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from assay_matrix.llm.byte_text import blocks, spread, text_bytes, words
from assay_matrix.llm.documents import documents, stored
from assay_matrix.sources.tables import read_table

# The most labelled rows a fit uses; of more, a fixed pseudo-random choice.
MOST_LABELS = 500_000
FEATURES = 192
RIDGE = 1e-3
WIDTH = 3.0
THRESHOLD = 0.3

# Character classes whose shares describe a text; the rest is class 0.
CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".,;:'\"?-()", b"!", b"|<>{}[]\\/=_~^`", b"#$%&*+@", bytes(range(128, 256)))
_CLASS = np.zeros(256, np.int64)
for _k, _chars in enumerate(CLASSES):
    _CLASS[list(_chars)] = _k + 1
N_CLASSES = len(CLASSES) + 1
N_STATISTICS = N_CLASSES + 6


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``N_STATISTICS`` numbers for each text; zeros for an empty one."""
    out = []
    for block in blocks([pa.RecordBatch.from_arrays([column], ["text"])]):
        data, offsets = text_bytes(block["text"])
        n, size = len(block), np.diff(offsets)
        counts = np.bincount(spread(offsets) * N_CLASSES + _CLASS[data], minlength=n * N_CLASSES).reshape(n, N_CLASSES)
        hashes, starts, ends, ranges = words(data, offsets)
        n_words, owner = np.diff(ranges), spread(ranges)
        order = np.lexsort((hashes, owner))
        again = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
        twice = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        some = np.maximum(n_words, 1)
        length = np.bincount(owner, ends - starts, n) / some
        square = np.bincount(owner, (ends - starts) ** 2, n) / some
        out.append(np.column_stack([
            np.sqrt(counts / np.maximum(size, 1)[:, None]),
            np.log1p(size),
            length,
            np.sqrt(np.maximum(square - length**2, 0)),
            np.bincount(owner[1:][twice], minlength=n) / some,
            np.bincount(owner[order][1:][again], minlength=n) / some,
            np.bincount(owner[order][1:][again], minlength=n) / some / np.log(some + np.e),
        ]))
    return np.concatenate(out) if out else np.zeros((0, N_STATISTICS))


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def cosines(self, statistics: np.ndarray) -> np.ndarray:
        """The random Fourier features, after a constant one."""
        rng = np.random.default_rng(7)
        directions = rng.normal(0, 1 / WIDTH, (N_STATISTICS, FEATURES))
        shifts = rng.uniform(0, 2 * np.pi, FEATURES)
        x = np.clip((statistics - self.mean) / self.scale, -8, 8)
        return np.column_stack([np.ones(len(x)), np.cos(x @ directions + shifts) * np.sqrt(2 / FEATURES)])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.cosines(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of good quality; within a level of the calibration the raw order stays."""
        raw = self.raw(statistics)
        return np.clip(0.999 * np.interp(raw, self.knots, self.levels) + 0.001 * np.clip(raw, 0, 1), 0, 1)


def _isotonic(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-decreasing means closest to the given groups' means (pool adjacent violators)."""
    pools: list[list[float]] = []
    for s, n in zip(sums, counts, strict=True):
        pools.append([s, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.concatenate([np.full(int(k), s / n) for s, n, k in pools])


def with_statistics(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns, the ``statistics`` of ``text``, and its hash as ``order``."""
    statistics = arrow_udf(lambda t: pa.array(list(text_statistics(t)), pa.list_(pa.float64())), "array<double>")
    return docs.select(*columns, statistics("text").alias("statistics"), F.xxhash64("text").alias("order"))


def fit_quality(labelled: DataFrame, most_labels: int = MOST_LABELS) -> QualityModel:
    """Fit to ``statistics``, ``order`` and ``label`` (0 or 1); rows without a label are left out.

    A quarter of the rows, chosen by ``order``, calibrates the model and has
    no part in the fit. Without any label every score is one half.
    """
    rows = stored(labelled.filter("label is not null").select(F.col("label").cast("double").alias("label"), "order", F.col("statistics").alias("x")))
    if rows.count() > most_labels:
        rows = rows.orderBy("order").limit(most_labels)
    # A few numbers a row; a fixed number of tasks bounds the sums.
    rows = stored(rows.repartition(16))
    moments = rows.select(F.posexplode("x")).groupBy("pos").agg(F.avg("col"), F.stddev_pop("col")).orderBy("pos").collect()
    if not moments:
        none = np.zeros(N_STATISTICS)
        return QualityModel(none, none + 1, np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    mean, scale = (np.array([r[i] for r in moments]) for i in (1, 2))
    model = QualityModel(mean, np.where(scale > 1e-6, scale, 1), np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    calibrates = F.pmod("order", F.lit(4)) == 0

    def sums(batches):
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = model.cosines(np.array(batch["x"].to_pylist()).reshape(len(batch), N_STATISTICS))
            total += z.T @ np.column_stack([z, np.asarray(batch["label"])])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = rows.filter(~calibrates).mapInArrow(sums, "cell long, value double").groupBy("cell").agg(F.sum("value")).orderBy("cell").collect()
    total = np.array([r[1] for r in cells]).reshape(FEATURES + 1, FEATURES + 2) if cells else np.zeros((FEATURES + 1, FEATURES + 2))
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * max(total[0, 0], 1) * np.eye(FEATURES + 1) / FEATURES, total[:, -1])

    raw = arrow_udf(lambda x: pa.array(model.raw(np.array(x.to_pylist()).reshape(len(x), N_STATISTICS))), "double")
    # Raw scores lie about 0 to 1, so steps of 1/500 make a bounded number of groups.
    step = F.round(F.greatest(F.least(raw("x"), F.lit(2.0)), F.lit(-1.0)) * 500) / 500
    groups = rows.filter(calibrates).groupBy(step.alias("raw")).agg(F.sum("label"), F.count("label")).orderBy("raw").collect()
    if groups:
        model.knots, good, n = (np.array([r[i] for r in groups], float) for i in range(3))
        model.levels = _isotonic(good, n)
    return model


def quality_score(model: QualityModel) -> Column:
    """The score of column ``text``; null counts as empty."""
    return arrow_udf(lambda t: pa.array(model.score(text_statistics(t))), "double")("text")


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def _fitted(spark: SparkSession, folder: str, statistics: DataFrame) -> QualityModel:
    """Fit to the labelled documents, without the fifth that is kept for evaluation."""
    labels = read_table(spark, folder, "labels").filter(~_held_out()).select("doc_id", F.col("quality").alias("label"))
    # Only numbers meet the labels; the texts stay where they are.
    return fit_quality(statistics.join(labels, "doc_id"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document's quality score, and whether it was kept for evaluation."""
    statistics = stored(with_statistics(documents(spark, folder), "doc_id"))
    model = _fitted(spark, folder, statistics)
    score = arrow_udf(lambda x: pa.array(model.score(np.array(x.to_pylist()).reshape(len(x), N_STATISTICS))), "double")("statistics")
    return statistics.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )


def drop_low_quality(spark: SparkSession, folder: str, docs: DataFrame) -> DataFrame:
    """``docs`` without those scored below the threshold, all columns as they were."""
    model = _fitted(spark, folder, with_statistics(docs, "doc_id"))
    return docs.filter(quality_score(model) >= THRESHOLD)
