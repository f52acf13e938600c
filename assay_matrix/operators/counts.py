"""Per-assay active counts that decide which assays a matrix keeps.

Both counts aggregate cells (one row per compound and assay), never raw
records, so a compound counts once per assay however many replicates,
files or copies it has. The per-assay aggregate is a plain count with a
map-side partial, so an assay holding a large share of all records costs
no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_any_actives(cells: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Bulk count: compounds with at least one active replicate, per assay.

    ``cells`` carries ``any_active``; ``group`` adds keys such as ``list_id``.
    Assays with no active compound get 0.
    """
    return cells.groupBy(*group, "aid").agg(
        F.count_if(F.col("any_active")).alias("n_active"),
        F.count(F.lit(1)).alias("n_compounds"),
    )


def count_resolved_actives(cells: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Consensus count: compounds whose resolved value is positive, per assay."""
    return cells.groupBy(*group, "aid").agg(
        F.count_if(F.col("value") > 0).alias("n_active"),
        F.count(F.lit(1)).alias("n_compounds"),
    )


def kept_assays(counts: DataFrame, min_actives: int = 0, group: Sequence[str] = ()) -> DataFrame:
    """Assays whose active count reaches ``min_actives``."""
    return counts.filter(F.col("n_active") >= F.lit(min_actives)).select(*group, "aid", "n_active")
