"""The stored tables a profiling job receives.

``assay_results``: one row per result record as delivered.
``compound_synonyms``: identifier text to compound id.
``roster_entries``: the users' compound lists in file order.
``assay_responses``: stored raw responses of per-identifier lookups.
``assays``: assay summary documents (XML).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("assay_results", "compound_synonyms", "roster_entries", "assay_responses", "assays")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the stored tables from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "assay_results")


def synonyms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "compound_synonyms")


def roster_entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "roster_entries")


def responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "assay_responses")


def assay_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "assays")
