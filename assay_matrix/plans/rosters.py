"""Roster jobs: cleaning, identifier types and identifier lookup reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay_matrix.operators import lookup, roster
from assay_matrix.sources.tables import records, roster_entries, synonyms


def clean_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank roster entry, trimmed, with its list's normalised type."""
    return roster.clean_roster(roster_entries(spark, folder))


def normalize_id_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per list: typed and normalised identifier type, bulk acceptance, entry count."""
    return roster.list_types(roster_entries(spark, folder))


def lookup_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Records found for each distinct text of name, InChIKey and SMILES lists (no retry)."""
    clean = roster.clean_roster(roster_entries(spark, folder)).filter(F.col("id_type").isin(*roster.SYNONYM_TYPES))
    texts = roster.distinct_texts(clean)
    cands = lookup.candidate_cids(texts, synonyms(spark, folder), fallback=False)
    return lookup.routed_records(cands, keyed(records(spark, folder))).select(
        "list_id", "identifier", "cid", "aid", "sid", "outcome", "batch_id", "line_no"
    )


def keyed(r: DataFrame) -> DataFrame:
    return r.filter(F.col("cid").isNotNull())


def cas_fallback_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """For name texts that find nothing directly, the compounds of the CAS- retry."""
    clean = roster.clean_roster(roster_entries(spark, folder)).filter(F.col("id_type") == "name")
    texts = roster.distinct_texts(clean)
    recs = keyed(records(spark, folder))
    cands = lookup.candidate_cids(texts, synonyms(spark, folder))
    direct_found = (
        cands.filter(F.col("route") == lookup.DIRECT)
        .join(recs.select("cid"), "cid", "left_semi")
        .select("list_id", "identifier")
        .distinct()
    )
    prefixed = (
        cands.filter(F.col("route") == lookup.PREFIXED)
        .join(direct_found, ["list_id", "identifier"], "left_anti")
        .select("list_id", "identifier", "cid")
        .distinct()
    )
    per_cid = recs.groupBy("cid").agg(F.count(F.lit(1)).alias("n_records"))
    return prefixed.join(per_cid, "cid", "left").select(
        "list_id", "identifier", "cid", F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records")
    )


def identifier_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Route (direct, prefixed or skipped) of every distinct roster text."""
    clean = roster.clean_roster(roster_entries(spark, folder))
    return lookup.resolution_report(roster.distinct_texts(clean), synonyms(spark, folder), keyed(records(spark, folder)))
