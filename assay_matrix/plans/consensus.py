"""Consensus pipeline: any identifier type to a consensus matrix.

Per list, each distinct clean text is looked up (compound id, or the
synonym table for names, InChIKeys and SMILES, with the ``CAS-`` retry for
names); the records found pool under the text. Replicates resolve to the
strict code they share, or 0 when they disagree; assays are kept when at
least ``min_actives`` found texts have a positive cell. The matrix has one
row per found entry and kept assay; entries that found nothing are reported
as skipped instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay_matrix.operators import counts, lookup, matrix, replicates, roster
from assay_matrix.plans.records import MIN_ACTIVES
from assay_matrix.session import checkpoint_root, scratch_path
from assay_matrix.sources.sinks import write_if_any
from assay_matrix.sources.tables import records, roster_entries, synonyms

ROW_COLUMNS = ("list_id", "pos", "identifier", "aid", "value")
TEXT_KEY = ("list_id", "identifier")


@dataclass
class ConsensusLookup:
    clean: DataFrame  # every clean entry: list_id, pos, identifier, id_type
    routes: DataFrame  # list_id, identifier, route taken (texts that found records)
    pooled: DataFrame  # records found, keyed by list_id and identifier

    @property
    def found_texts(self) -> DataFrame:
        return self.routes.select(*TEXT_KEY)

    @property
    def found_entries(self) -> DataFrame:
        return self.clean.join(self.found_texts, list(TEXT_KEY), "left_semi")

    @property
    def skipped(self) -> DataFrame:
        return lookup.skipped_entries(self.clean, self.found_texts)


# Record columns the consensus jobs read downstream of the lookup.
POOLED_COLUMNS = ("cid", "aid", "sid", "outcome", "batch_id", "line_no")


def consensus_lookup(entries: DataFrame, syn: DataFrame, recs: DataFrame, materialize: bool = True) -> ConsensusLookup:
    """Look every roster text up once.

    The records found (roster-sized, a small slice of the dump) feed the
    route choice, the cells and the found entries; with ``materialize`` they
    are checkpointed to the shared checkpoint folder so the dump is scanned
    and shuffled once however many branches read them.
    """
    clean = roster.clean_roster(entries)
    texts = roster.distinct_texts(clean)
    recs = recs.filter(F.col("cid").isNotNull()).select(*POOLED_COLUMNS)
    routed = lookup.routed_records(lookup.candidate_cids(texts, syn), recs)
    if materialize:
        checkpoint_root(entries.sparkSession)
        routed = routed.checkpoint(eager=True)
    routes = lookup.chosen_routes(routed)
    return ConsensusLookup(clean, routes, lookup.pooled_records(routed, routes))


def consensus_cells_of(found: ConsensusLookup, ordered: bool = False) -> DataFrame:
    """Cells per (list, text, aid); ``ordered`` applies the label-based rule."""
    coded = replicates.with_codes(found.pooled)
    if ordered:
        return replicates.resolve_consensus_as_written(coded, keys=TEXT_KEY)
    return replicates.resolve_consensus(coded, keys=TEXT_KEY)


def kept_of(cells: DataFrame, min_actives: int) -> DataFrame:
    return counts.kept_assays(counts.count_resolved_actives(cells, group=("list_id",)), min_actives, group=("list_id",))


def consensus_matrix(
    entries: DataFrame, syn: DataFrame, recs: DataFrame, min_actives: int = 0, ordered: bool = False
) -> tuple[DataFrame, DataFrame]:
    """The long dense consensus matrix and the skipped entries of every list."""
    found = consensus_lookup(entries, syn, recs)
    cells = consensus_cells_of(found, ordered)
    kept = kept_of(cells, min_actives)
    rows = matrix.dense_rows(found.found_entries.select("list_id", "pos", "identifier"), kept, cells, cell_key=TEXT_KEY)
    return rows.select(*ROW_COLUMNS), found.skipped


def roster_consensus_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Consensus matrix of every roster over assays with 10 or more positive texts; saves the entries skipped, if any."""
    rows, skipped = consensus_matrix(roster_entries(spark, folder), synonyms(spark, folder), records(spark, folder), MIN_ACTIVES)
    write_if_any(skipped, scratch_path(spark, "consensus-skipped"), ["list_id", "pos"])
    return rows


def consensus_matrix_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Consensus matrix with replicates resolved by the label-based rule."""
    rows, _ = consensus_matrix(
        roster_entries(spark, folder), synonyms(spark, folder), records(spark, folder), MIN_ACTIVES, ordered=True
    )
    return rows


def consensus_skipped(spark: SparkSession, folder: str) -> DataFrame:
    """Roster entries that found no records, directly or by the CAS- retry."""
    found = consensus_lookup(roster_entries(spark, folder), synonyms(spark, folder), records(spark, folder))
    return found.skipped


def assay_major_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every found text's resolved label per assay tested in its list, null if untested.

    The label is the earliest record's raw label when all of the pair's raw
    labels agree (null is a label), else ``'0'``.
    """
    found = consensus_lookup(roster_entries(spark, folder), synonyms(spark, folder), records(spark, folder))
    pairs = found.pooled.groupBy(*TEXT_KEY, "aid").agg(
        F.min_by("outcome", replicates.order_key()).alias("_first"),
        F.count_distinct(F.struct(F.col("outcome"))).alias("_n"),
    ).select(*TEXT_KEY, "aid", F.when(F.col("_n") == 1, F.col("_first")).otherwise(F.lit("0")).alias("label"))
    rows = matrix.aligned_rows(found.found_texts, pairs, pairs, TEXT_KEY, value="label")
    return rows.select("list_id", "aid", "identifier", "label")
