"""Dump-wide jobs over the result records: codes, cells and assay counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay_matrix.operators import counts, matrix, replicates
from assay_matrix.sources.tables import assay_docs, records

# Threshold of active compounds an assay needs to stay in a matrix, as in the
# documented example run.
MIN_ACTIVES = 10


def coded_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records that name a compound, with both activity codes."""
    return replicates.with_codes(replicates.keyed(records(spark, folder)))


def encoded_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every record's raw label under the strict and the inclusive rule."""
    r = replicates.with_codes(records(spark, folder))
    return r.select("aid", "cid", "batch_id", "line_no", "outcome", "strict_code", "inclusive_code")


def first_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Raw label of each compound-assay pair's first record in delivery order."""
    return replicates.first_outcome(replicates.keyed(records(spark, folder)))


def replicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs whose replicates carry more than one distinct raw label."""
    return replicates.replicate_conflicts(replicates.keyed(records(spark, folder)))


def consensus_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Consensus value of every compound and assay."""
    return replicates.resolve_consensus(coded_records(spark, folder))


def consensus_cells_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Consensus values by the label-based rule, which checks only some assays."""
    return replicates.resolve_consensus_as_written(coded_records(spark, folder))


def bulk_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk cells: maximum inclusive code per pair and whether any replicate was active."""
    return replicates.merge_replicates(coded_records(spark, folder), "max")


def replicate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """All named replicate reducers per compound and assay."""
    return replicates.replicate_summary(coded_records(spark, folder))


def annotate_replicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its pair's mean and maximum inclusive code."""
    a = replicates.annotate_replicates(coded_records(spark, folder), "mean")
    return a.select("aid", "cid", "batch_id", "line_no", F.col("inclusive_code").alias("code"), "merged", "pair_max")


def assay_active_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per assay: compounds with an active replicate, and compounds tested."""
    return counts.count_any_actives(bulk_cells(spark, folder))


def assay_resolved_active_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per assay: compounds whose consensus value is positive, and compounds tested."""
    return counts.count_resolved_actives(consensus_cells(spark, folder))


def kept_consensus_cells(spark: SparkSession, folder: str, min_actives: int = MIN_ACTIVES) -> DataFrame:
    """Consensus cells (zeros included) of assays with enough positive compounds."""
    cells = consensus_cells(spark, folder)
    kept = counts.kept_assays(counts.count_resolved_actives(cells), min_actives)
    return cells.join(kept, "aid", "inner").select("cid", "aid", "value", "n_active")


def rule_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs where the consensus and the bulk rule give different values."""
    cells = coded_records(spark, folder).groupBy("cid", "aid").agg(
        replicates.consensus_value("strict_code").alias("consensus"),
        F.max("inclusive_code").cast("int").alias("bulk"),
    )
    return cells.filter(F.col("consensus") != F.col("bulk"))


def dump_kept_assays(coded: DataFrame, min_actives: int) -> DataFrame:
    """Assays with at least ``min_actives`` compounds that have an active record.

    Counted from the active records alone (distinct compound and assay, then
    per assay), a much smaller shuffle than the full cells.
    """
    if min_actives <= 0:
        return coded.select("aid").distinct()
    active = coded.filter(F.col("inclusive_code") == 1).select("cid", "aid").distinct()
    return active.groupBy("aid").agg(F.count(F.lit(1)).alias("n_active")).filter(F.col("n_active") >= min_actives)


def dump_kept_cells(spark: SparkSession, folder: str, min_actives: int = MIN_ACTIVES, how="max") -> DataFrame:
    """Bulk cells of assays with at least ``min_actives`` active compounds dump-wide.

    Catalyst moves the kept-assay semi-join below the cell aggregate, so only
    records of kept assays are shuffled for the cells; the count side
    shuffles only distinct active (compound, assay) pairs.
    """
    coded = coded_records(spark, folder)
    cells = replicates.merge_replicates(coded, how)
    return matrix.filter_min_actives(cells, dump_kept_assays(coded, min_actives))


def bulk_matrix_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The dump-wide bulk matrix in sparse long form (no roster)."""
    return dump_kept_cells(spark, folder).select("cid", "aid", "value")


def odd_assay_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The text form of every odd assay id in the catalogue (a restriction list)."""
    return assay_docs(spark, folder).filter(F.col("aid") % 2 == 1).select(F.col("aid").cast("string").alias("aid"))


def restrict_assays(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the odd assay ids of the catalogue, all columns."""
    return matrix.restrict_assays(records(spark, folder), odd_assay_ids(spark, folder))


def annotate_replicates_all_reducers(spark: SparkSession, folder: str) -> DataFrame:
    """Every record that names a compound, with its pair's value under each named reducer."""
    named = {
        "count": "n_records", "min": "min", "max": "max", "sum": "total", "mean": "mean", "median": "median", "first": "first",
        "last": "last", "prod": "product", "nunique": "n_distinct", "std": "std", "var": "variance",
    }
    rows = replicates.annotate_all_reducers(coded_records(spark, folder))
    counted = ("count", "nunique")
    values = [F.col(f"pair_{how}").cast("long" if how in counted else "double").alias(name) for how, name in named.items()]
    return rows.select("aid", "cid", "batch_id", "line_no", F.col("inclusive_code").cast("int").alias("code"), *values)
