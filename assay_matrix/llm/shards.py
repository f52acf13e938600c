"""Shuffle a corpus into shards larger than memory, in two passes.

The first pass scatters the documents into buckets by a seeded hash, so that
any order of the input is gone and each bucket fits in a task's memory. The
second reads one bucket at a time, puts it in random order with a
Fisher-Yates shuffle, and writes it behind the shard's earlier buckets.

A document's shard follows from its id and the number of shards alone. With
one shard more, the documents that move all go to the new one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from assay_matrix.llm.documents import documents

SHARDS = 40
SEED = 20_240_229
BUCKET_BYTES = 64 << 20


def shard_of(doc_id: Column, shards: int, seed: int = SEED) -> Column:
    """The shard whose hash with the document's id is highest.

    A further shard changes the outcome only where its own hash is higher
    still. Equal shares hold for distinct ids.
    """
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(n), doc_id).alias("draw"), F.lit(n).alias("shard")) for n in range(shards)]
    return F.array_max(F.array(*draws))["shard"]


def _shuffled(docs: DataFrame, shards: int = SHARDS, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Each row of ``docs`` as ``row``, with its ``shard``, ``slot`` and ``bucket``; a task holds whole buckets."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    total = docs.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    scattered = docs.select(
        F.struct("*").alias("row"),
        shard_of(F.col("doc_id"), shards, seed).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(buckets)).alias("bucket"),
    )
    # One small row per bucket: how many rows the shard's earlier buckets hold.
    counts = scattered.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))

    def shuffle(key, rows):
        shard, bucket = (k.as_py() for k in key)
        # Rows arrive in any order; a fixed one first makes a rerun equal.
        rows = rows.take(np.lexsort((rows["tie"].to_numpy(), rows["order"].to_numpy())))
        order = np.random.default_rng([seed, shard, bucket]).permutation(len(rows))
        slots = pa.array(np.arange(len(rows)) + rows["begin"][0].as_py())
        return pa.table([rows["row"].take(order), rows["shard"], slots, rows["bucket"]], ["row", "shard", "slot", "bucket"])

    schema = StructType([scattered.schema["row"], StructField("shard", IntegerType()), StructField("slot", LongType()), StructField("bucket", LongType())])
    placed = scattered.join(begins, ["shard", "bucket"]).select("*", F.xxhash64("row.doc_id").alias("order"), F.xxhash64("row.text").alias("tie"))
    return placed.groupBy("shard", "bucket").applyInArrow(shuffle, schema)


def shuffle_into_shards(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with a ``shard`` and a ``slot`` for each row, slots running from 0 without gaps.

    ``settings`` are the number of ``shards``, the ``seed`` and
    ``bucket_bytes``, the text that a task shuffles at once. Columns named
    ``shard`` or ``slot`` are replaced. Rows that share a ``doc_id``, or have
    none, share a shard.
    """
    return _shuffled(docs.drop("shard", "slot"), **settings).select("row.*", "shard", "slot")


def write_shards(docs: DataFrame, path: str, **settings) -> None:
    """Write the shards below the new folder ``path``, each as a folder of parts.

    A part is one bucket, a file that the task which shuffled it writes, so
    no shard has to fit in a task. The shard's order is that of its parts'
    numbers, then of the slots, in which each file's rows lie. Columns named
    ``shard``, ``slot`` or ``part`` are replaced.
    """
    placed = _shuffled(docs.drop("shard", "slot", "part"), **settings).select("row.*", "shard", "slot", F.col("bucket").alias("part"))
    placed.sortWithinPartitions("shard", "part", "slot").write.partitionBy("shard", "part").parquet(path)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the two-pass shuffle puts every stored document."""
    placed = shuffle_into_shards(documents(spark, folder).select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )
