"""Whiten embedding vectors: centre them and give every direction the same spread.

Collections hold many copies of the same vector. So equal vectors are grouped
first; the fit takes each distinct one once, weighted by its number of copies
(or by one, so that copies don't pull the directions towards themselves), and
each is whitened once. The rows then fetch their vector's result by its hash.

Vectors are compared and summed as whole numbers, so neither the grouping nor
the mean depends on the order of the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assay_matrix.llm.documents import stored
from assay_matrix.llm.group_join import join_groups
from assay_matrix.sources.tables import read_table

COMPONENTS = 32
# An entry c is held as floor(STEPS * c) + SHIFT. Scaled entries beyond LARGEST count as that.
STEPS = 64
SHIFT = 1_000_000
LARGEST = float(1 << 31)
# Directions with less than this share of the largest spread count as flat.
FLAT = 1e-12


def whole_numbers(vector: Column) -> Column:
    """The vector in whole steps; null if it is absent or holds an absent or non-finite entry."""
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    scaled = F.transform(vector, lambda c: F.floor(F.greatest(F.least(c.cast("double") * STEPS, F.lit(LARGEST)), F.lit(-LARGEST))) + SHIFT)
    return F.when(usable, scaled)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch["x"].flatten()).reshape(len(batch), -1)


def _summed(rows: DataFrame, part, kind: str) -> np.ndarray:
    """The sum over all tasks of the array that ``part`` makes of each task's batches."""

    def cells(batches):
        total = sum(map(part, batches), 0)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    value = F.col("value").cast("decimal(38,0)") if kind == "long" else F.col("value")
    return np.array([r[1] for r in rows.mapInArrow(cells, f"cell long, value {kind}").groupBy("cell").agg(F.sum(value)).orderBy("cell").collect()])


@dataclass
class Whitening:
    """Mean, directions and spreads of a set of whole-number vectors."""

    n: int
    sums: list[int]
    variances: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        # Taking off the mean's whole part first loses no digits.
        whole = np.array([s // self.n for s in self.sums], np.int64)
        return (x - whole) - np.array([s % self.n / self.n for s in self.sums])

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions / np.sqrt(self.variances)

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Sum of ``(n * x - sum) ** 2`` over the entries, exactly; null where a long can't hold it."""
        # Whole numbers wrap around, so a result that fits is right whatever its terms were.
        sums = np.array([s % (1 << 64) for s in self.sums], np.uint64)
        terms = np.uint64(self.n) * x.astype(np.int64).view(np.uint64) - sums
        size = (self.centred(x) ** 2).sum(1) * float(self.n) ** 2
        return pa.array((terms * terms).sum(1, dtype=np.uint64).view(np.int64), mask=size >= 2.0**63)


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS, weigh_copies: bool = True) -> Whitening | None:
    """Fit to the vectors ``x``, each counting ``n`` times, or once; null without any spread.

    All vectors must have the same length. The driver gets sums and the
    covariance matrix alone, whose size follows from that length.
    """

    def weights(batch):
        return np.asarray(batch["n"]) if weigh_copies else np.ones(len(batch), np.int64)

    count = distinct.agg(F.sum("n") if weigh_copies else F.count("n")).first()[0]
    sums = [int(s) for s in _summed(distinct, lambda b: weights(b) @ _matrix(b), "long")]
    if not sums:
        return None
    model = Whitening(count, sums, np.ones(0), np.zeros((len(sums), 0)), np.ones(0))

    def products(batch):
        c = model.centred(_matrix(batch))
        return (c * weights(batch)[:, None]).T @ c

    covariance = _summed(distinct, products, "double").reshape(len(sums), -1) / count
    values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > FLAT * max(values[-1], 0)]
    if not len(order):
        return None
    model.variances, model.directions = values[order], vectors[:, order]
    model.explained = values[order] / np.trace(covariance)
    return model


def whiten(vectors: DataFrame, components: int = COMPONENTS, weigh_copies: bool = True) -> DataFrame:
    """``vec_id, n, deviation, whitened, explained, identity_error`` for each usable ``embedding``.

    ``whitened`` holds the values along up to ``components`` directions of
    falling spread, and ``explained`` each direction's share of the total
    spread; flat directions have no value. ``identity_error`` says how far
    the covariance of the whitened vectors is from the identity. ``n`` counts
    the vectors fitted to.

    Rows whose vector is absent, holds an absent or non-finite entry, or has
    another length than most are left out. Repeated rows and ids count as
    often as they occur. Without any spread there are no rows.
    """
    points = vectors.select("vec_id", whole_numbers(F.col("embedding")).alias("x")).filter("x is not null")
    key = F.xxhash64("x").alias("key"), F.xxhash64(F.lit(1), "x").alias("key2")
    distinct = stored(points.groupBy("x").agg(F.count(F.lit(1)).alias("n")))
    lengths = distinct.groupBy(F.size("x").alias("length")).agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    schema = "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    if lengths is None or not lengths.length:
        return vectors.sparkSession.createDataFrame([], schema)
    distinct = distinct.filter(F.size("x") == lengths.length)
    model = fit_whitening(distinct, components, weigh_copies)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def apply(batches):
        for batch in batches:
            x = _matrix(batch)
            values = pa.array(model.apply(x).ravel())
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(model.variances), values)
            yield pa.RecordBatch.from_arrays([batch["key"], batch["key2"], batch["n"], model.deviation(x), lists], ["key", "key2", "n", "deviation", "x"])

    results = stored(distinct.select("x", "n", *key).mapInArrow(apply, "key long, key2 long, n long, deviation long, x array<double>"))

    def products(batch):
        w = _matrix(batch)
        return (w * (np.asarray(batch["n"]) if weigh_copies else np.ones(len(w)))[:, None]).T @ w

    spread = _summed(results, products, "double").reshape(len(model.variances), -1) / model.n
    error = float(np.abs(spread - np.eye(len(spread))).max())
    return join_groups(stored(points.select("vec_id", *key)), results, "key", "key2").select(
        "vec_id", F.lit(model.n).cast("long").alias("n"), "deviation", F.col("x").alias("whitened"),
        F.lit(model.explained.tolist()).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The stored embeddings along their 32 widest directions, a row for each."""
    return whiten(read_table(spark, folder, "embeddings")).select(
        "vec_id", F.posexplode(F.arrays_zip("whitened", "explained")).alias("pos", "along"), "n", "deviation", "identity_error"
    ).select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "along.whitened", "along.explained", "identity_error"
    )
