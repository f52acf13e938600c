"""Identifier lookup: roster texts to compounds to result records.

The synonym table stands in for the remote name service. A text of type
``cid`` names the compound with that id; ``name``, ``inchikey`` and ``smiles``
texts name every compound the synonym table maps the exact text to, and
those compounds' records pool under the text as replicates. A ``name`` text
that finds no records is retried once with the ``CAS-`` prefix and keeps its
original label.

All joins against the records are on ``cid`` and share one exchange of the
records, so the large table is shuffled once whatever the number of lookup
routes; everything else works on roster-sized tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay_matrix.functions.text import cid_from_text
from assay_matrix.operators.roster import SYNONYM_TYPES

DIRECT = "direct"
PREFIXED = "prefixed"
SKIPPED = "skipped"
CAS_PREFIX = "CAS-"


def _synonym_map(synonyms: DataFrame) -> DataFrame:
    return synonyms.select(
        F.col("id_type").alias("_syn_type"), F.col("identifier").alias("_syn_text"), "cid"
    ).distinct()


def candidate_cids(texts: DataFrame, synonyms: DataFrame, fallback: bool = True) -> DataFrame:
    """Every compound a text could resolve to, tagged with its route.

    ``texts`` has ``list_id, id_type, identifier``. Returns
    ``list_id, identifier, id_type, route, cid`` with route ``direct`` or
    ``prefixed`` (the ``CAS-`` retry, for names only).
    """
    syn = _synonym_map(synonyms)
    base = texts.select("list_id", "id_type", "identifier")
    by_cid = base.filter(F.col("id_type") == "cid").select(
        "list_id", "identifier", "id_type", F.lit(DIRECT).alias("route"), cid_from_text("identifier").alias("cid")
    ).filter(F.col("cid").isNotNull())
    by_syn = (
        base.filter(F.col("id_type").isin(*SYNONYM_TYPES))
        .join(syn, (F.col("id_type") == F.col("_syn_type")) & (F.col("identifier") == F.col("_syn_text")))
        .select("list_id", "identifier", "id_type", F.lit(DIRECT).alias("route"), "cid")
    )
    out = by_cid.unionByName(by_syn)
    if fallback:
        by_prefix = (
            base.filter(F.col("id_type") == "name")
            .join(
                syn,
                (F.col("_syn_type") == "name")
                & (F.col("_syn_text") == F.concat(F.lit(CAS_PREFIX), F.col("identifier"))),
            )
            .select("list_id", "identifier", "id_type", F.lit(PREFIXED).alias("route"), "cid")
        )
        out = out.unionByName(by_prefix)
    return out


def routed_records(candidates: DataFrame, records: DataFrame) -> DataFrame:
    """Records of every candidate compound, tagged with the text and route.

    One join of the roster-sized candidates with the records (the records
    are shuffled once, by ``cid``).
    """
    return candidates.select("list_id", "identifier", "route", "cid").join(records, "cid", "inner")


def chosen_routes(routed: DataFrame) -> DataFrame:
    """The route each text resolves by: direct if it found records, else prefixed.

    Returns ``list_id, identifier, route`` for texts that found records.
    """
    return routed.groupBy("list_id", "identifier").agg(
        # "direct" sorts before "prefixed", so the minimum prefers it.
        F.min("route").alias("route")
    )


def pooled_records(routed: DataFrame, routes: DataFrame) -> DataFrame:
    """Records found under each text by its chosen route (compounds pool)."""
    return routed.join(routes, ["list_id", "identifier", "route"], "left_semi")


def lookup_records(texts: DataFrame, synonyms: DataFrame, records: DataFrame, fallback: bool = True) -> DataFrame:
    """Records found for each distinct text (direct route, else the CAS- retry)."""
    routed = routed_records(candidate_cids(texts, synonyms, fallback=fallback), records)
    return pooled_records(routed, chosen_routes(routed))


def skipped_entries(clean: DataFrame, found_texts: DataFrame) -> DataFrame:
    """Entries (repeats repeat) whose text found no records: ``reason = not_found``."""
    return clean.join(found_texts.select("list_id", "identifier").distinct(), ["list_id", "identifier"], "left_anti").select(
        "list_id", "pos", "identifier", F.lit("not_found").alias("reason")
    )


def resolution_report(texts: DataFrame, synonyms: DataFrame, records: DataFrame) -> DataFrame:
    """How every distinct text resolved, with the compounds and records of its route."""
    cands = candidate_cids(texts, synonyms)
    per_cid = records.groupBy("cid").agg(F.count(F.lit(1)).alias("_n"))
    routed = cands.join(per_cid, "cid", "left").groupBy("list_id", "identifier", "route").agg(
        F.count_distinct("cid").alias("n_cids"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_records"),
    )
    found = routed.filter(F.col("n_records") > 0).groupBy("list_id", "identifier").agg(
        F.min_by(F.struct("route", "n_cids", "n_records"), F.col("route")).alias("r")
    )
    return (
        texts.select("list_id", "identifier", "n_entries")
        .join(found, ["list_id", "identifier"], "left")
        .select(
            "list_id",
            "identifier",
            F.coalesce(F.col("r.route"), F.lit(SKIPPED)).alias("route"),
            F.coalesce(F.col("r.n_cids"), F.lit(0)).cast("long").alias("n_cids"),
            F.coalesce(F.col("r.n_records"), F.lit(0)).cast("long").alias("n_records"),
            F.col("n_entries").cast("long"),
        )
    )


def select_compounds(records: DataFrame, cid_entries: DataFrame) -> DataFrame:
    """Bulk extract: records of the compounds each list names, once per list."""
    named = cid_entries.filter(F.col("cid").isNotNull()).select("list_id", "cid").distinct()
    return named.join(records, "cid", "inner")
