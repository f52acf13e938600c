"""Exact duplicates, with frequent texts settled before the shuffle.

A text that very many documents share would send all of them to one task. So
Misra-Gries summaries, one per task and merged, name the digests that may be
frequent; an exact count verifies them, and the verified ones, at most
``COUNTERS`` rows, are broadcast. Their losing copies are settled where they
are read. All other documents meet their few copies through an ordinary
shuffle on the digest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assay_matrix.llm.documents import documents, stored

# A digest held by more than one in COUNTERS + 1 rows is surely found.
COUNTERS = 1000


def _digest() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")


def _reduce(counts: pd.Series, counters: int) -> pd.Series:
    """At most ``counters`` counts, all lowered by the largest that doesn't fit."""
    if len(counts) <= counters:
        return counts
    cut = np.partition(counts.to_numpy(), -counters - 1)[-counters - 1]
    return counts[counts > cut] - cut


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Digests shared by many rows, with their exact ``group_size`` and ``keep_id``; at most ``counters`` rows."""

    def summarise(batches):
        held = pd.Series(dtype="int64")
        for batch in batches:
            held = _reduce(held.add(batch["digest"].to_pandas().value_counts(), fill_value=0).astype("int64"), counters)
        yield pa.RecordBatch.from_arrays(
            [pa.array(held.index.to_list(), pa.string()), pa.array(held.to_numpy(), pa.int64())], ["digest", "held"]
        )

    # The largest merged counts hold every digest above the bound.
    merged = (
        digests.select("digest").mapInArrow(summarise, "digest string, held long")
        .groupBy("digest").agg(F.sum("held").alias("held"))
        .orderBy(F.desc("held"), "digest").limit(counters)
    )
    return (
        digests.join(F.broadcast(merged.select("digest")), "digest")
        .groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), F.max("doc_id").alias("keep_id"))
        .filter("group_size > 1")
    )


def mark_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical, an absent text being an empty one. The
    row with the largest ``doc_id`` stays (an absent id is the smallest); of
    several rows with that id, one. An empty table gives an empty result.
    """
    digests = stored(docs.select("doc_id", _digest()))
    frequent = stored(frequent_digests(digests, counters))
    known = digests.join(F.broadcast(frequent), "digest", "left")
    loses = F.col("group_size").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("keep_id"))
    group = Window.partitionBy("digest")
    first = F.row_number().over(group.orderBy(F.desc_nulls_last("doc_id"))) == 1
    met = known.filter(~loses).select(
        "doc_id",
        F.max("doc_id").over(group).alias("keep_id"),
        F.coalesce("group_size", F.count(F.lit(1)).over(group)).alias("group_size"),
        first.alias("kept"),
        "digest",
    )
    settled = known.filter(loses).select("doc_id", "keep_id", "group_size", F.lit(False).alias("kept"), "digest")
    return met.unionByName(settled).withColumnRenamed("digest", "text_sha256")


def drop_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``docs`` with one row of each distinct text, all columns as they were.

    Which row stays follows ``mark_copies``.
    """
    digests = stored(docs.select("doc_id", _digest()))
    frequent = stored(frequent_digests(digests, counters))
    row = docs.select(F.struct("*").alias("row"), "doc_id", _digest())
    known = row.join(F.broadcast(frequent), "digest", "left")
    group = Window.partitionBy("digest").orderBy(F.desc_nulls_last("doc_id"))
    return (
        known.filter(F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id")))
        .withColumn("rank", F.row_number().over(group)).filter("rank = 1").select("row.*")
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document with the copy of its text that stays."""
    return mark_copies(documents(spark, folder))
