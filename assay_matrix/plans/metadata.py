"""Metadata jobs over the assay summary documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assay_matrix.operators import counts, metadata
from assay_matrix.plans.records import MIN_ACTIVES, bulk_cells
from assay_matrix.sources.tables import assay_docs

# Properties the documented examples ask for, plus a nested path.
DEFAULT_PROPERTIES = ("Name", "Description", "Target/Name")


def assay_property(spark: SparkSession, folder: str, props=DEFAULT_PROPERTIES) -> DataFrame:
    """Texts of each named property of every well-formed summary document."""
    return metadata.assay_property(assay_docs(spark, folder), props)


def assay_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Source, title, descriptions, protocols, target and method of every assay."""
    return metadata.catalog(assay_docs(spark, folder))


def assay_doc_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Summary documents that are missing or not well-formed."""
    return metadata.doc_problems(assay_docs(spark, folder))


def kept_assay_annotations(spark: SparkSession, folder: str, min_actives: int = MIN_ACTIVES) -> DataFrame:
    """Assays kept by the dump-wide bulk filter, with title and target."""
    kept = counts.kept_assays(counts.count_any_actives(bulk_cells(spark, folder)), min_actives)
    docs = metadata.first_texts(assay_docs(spark, folder), name="Name", target="Target/Name")
    return kept.join(docs, "aid", "left").select("aid", "n_active", "name", "target")
