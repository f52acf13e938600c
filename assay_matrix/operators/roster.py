"""Roster cleaning: the users' ordered identifier lists.

A roster entry is ``(list_id, pos, identifier, id_type)``; ``pos`` is the
1-based line of the entry in its list, so order survives in an unordered
DataFrame. Cleaning trims spaces, tabs, CR and LF, drops null and blank
entries and keeps repeats; the list's identifier type is normalised to the
lookup namespace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay_matrix.functions.text import cid_from_text, clean_text, normalize_id_type

# Identifier types a lookup through the synonym table understands.
SYNONYM_TYPES = ("name", "inchikey", "smiles")
# The only identifier type the bulk job accepts.
BULK_TYPES = ("cid",)


def clean_roster(entries: DataFrame) -> DataFrame:
    """``list_id, pos, identifier, id_type`` for every non-blank entry."""
    return (
        entries.select(
            "list_id",
            "pos",
            clean_text("identifier").alias("identifier"),
            normalize_id_type("id_type").alias("id_type"),
        )
        .filter(F.col("identifier").isNotNull())
    )


def list_types(entries: DataFrame) -> DataFrame:
    """One row per list: its raw and normalised type, bulk acceptance, entry count."""
    return (
        entries.groupBy("list_id")
        .agg(F.min("id_type").alias("raw_type"), F.count(F.lit(1)).alias("n_entries"))
        .select(
            "list_id",
            "raw_type",
            normalize_id_type("raw_type").alias("id_type"),
            normalize_id_type("raw_type").isin(*BULK_TYPES).alias("bulk_accepted"),
            "n_entries",
        )
    )


def cid_entries(clean: DataFrame) -> DataFrame:
    """Entries of compound-id lists with the compound each names (null if none).

    Lists of any other type are rejected: they contribute no rows.
    """
    return clean.filter(F.col("id_type").isin(*BULK_TYPES)).withColumn("cid", cid_from_text("identifier"))


def distinct_texts(clean: DataFrame) -> DataFrame:
    """One row per list and distinct clean text, with its entry count.

    Lookups run once per distinct text; repeats are restored when the
    result is aligned back to entry positions.
    """
    return clean.groupBy("list_id", "id_type", "identifier").agg(
        F.count(F.lit(1)).alias("n_entries"), F.min("pos").alias("first_pos")
    )
