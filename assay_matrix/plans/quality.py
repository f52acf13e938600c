"""Validation reports on the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay_matrix.functions.codes import DOCUMENTED_LABELS
from assay_matrix.operators import replicates
from assay_matrix.sources.tables import records, synonyms


def label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome labels outside the documented five (null included), with counts.

    Counted in two steps, by (label, assay) and then by label, so that a
    label held by a large share of all rows is combined map-side.
    """
    r = records(spark, folder).filter(
        F.col("outcome").isNull() | ~F.col("outcome").isin(*DOCUMENTED_LABELS)
    )
    per_assay = r.groupBy("outcome", "aid").agg(F.count(F.lit(1)).alias("_n"))
    return per_assay.groupBy("outcome").agg(
        F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_assays")
    )


def assay_conflict_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per assay: compounds tested, replicated, and with disagreeing replicates."""
    pairs = replicates.label_counts(replicates.keyed(records(spark, folder)))
    return pairs.groupBy("aid").agg(
        F.count(F.lit(1)).alias("n_compounds"),
        F.count_if(F.col("n_records") >= 2).alias("n_replicated"),
        F.count_if(F.col("n_labels") >= 2).alias("n_conflicting"),
    )


def repeated_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery files loaded more than once: copies, distinct lines and rows."""
    lines = records(spark, folder).groupBy("batch_id", "line_no").agg(F.count(F.lit(1)).alias("_n"))
    files = lines.groupBy("batch_id").agg(
        F.max("_n").cast("long").alias("copies"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("_n").cast("long").alias("n_rows"),
    )
    return files.filter(F.col("copies") > 1)


def synonym_ambiguity(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers mapped to two or more distinct compounds, with those compounds."""
    s = synonyms(spark, folder).select("id_type", "identifier", "cid").distinct()
    multi = s.groupBy("id_type", "identifier").agg(F.count(F.lit(1)).alias("n_cids")).filter(F.col("n_cids") >= 2)
    return (
        s.join(multi, ["id_type", "identifier"], "left_semi")
        .groupBy("id_type", "identifier")
        .agg(F.count(F.lit(1)).alias("n_cids"), F.array_sort(F.collect_list("cid")).alias("cids"))
    )
