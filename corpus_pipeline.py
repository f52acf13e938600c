"""From raw documents to packed training sequences, in five stages.

``run`` applies the stages in order. Each stage's result is written below the
shared checkpoint folder and read again, so a lost executor repeats one stage
at most and every stage reads only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assay_matrix.llm.benchmark_passages import drop_contaminated
from assay_matrix.llm.documents import documents
from assay_matrix.llm.exact_copies import drop_copies
from assay_matrix.llm.near_copies import drop_near_copies
from assay_matrix.llm.packing import pack_documents, stored_tokenizer
from assay_matrix.llm.quality_model import drop_low_quality
from assay_matrix.session import scratch_path
from assay_matrix.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, fitted to the stored labels, doesn't reject."""
    return drop_low_quality(spark, folder, docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the stored benchmark."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their tokens and places in the training sequences."""
    return pack_documents(docs, stored_tokenizer())


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", distinct_texts),
    ("near dedup", distinct_contents),
    ("benchmark decontamination", without_benchmark),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The stages applied to the stored documents."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
