"""What a grown dump changes in the matrices that users already have.

Both versions of a matrix come from one pass over the records: each cell keeps
its value from all records and from those that had arrived by a given time.
Where both versions keep an assay, only cells can differ, and these are few.
An assay that enters or leaves the matrix changes the value of every entry.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay_matrix.functions.codes import inclusive_code
from assay_matrix.operators import matrix, roster
from assay_matrix.plans.bulk import list_extract
from assay_matrix.plans.records import MIN_ACTIVES
from assay_matrix.session import written
from assay_matrix.sources.tables import records, roster_entries

# Start of the latest year of deliveries.
SINCE = datetime(2026, 1, 1, tzinfo=timezone.utc)


def matrix_changes(entries: DataFrame, recs: DataFrame, since: datetime, min_actives: int = 0) -> DataFrame:
    """Values of each compound-id list's bulk matrix that records retrieved from ``since`` on have changed.

    ``list_id, pos, identifier, aid, old_value, new_value``; a value is null
    where that version of the matrix doesn't keep the assay.
    """
    ent = roster.cid_entries(roster.clean_roster(entries)).select("list_id", "pos", "identifier", "cid")
    code = inclusive_code("outcome").cast("double")
    cells = written(
        list_extract(entries, recs).groupBy("list_id", "cid", "aid").agg(
            F.max(F.when(F.col("retrieved_at") < F.lit(since), code)).alias("old"), F.max(code).alias("new")
        ),
        "cell-versions",
    )

    def keeps(version):
        return F.count_if(F.col(version) == 1) >= min_actives

    # Without a threshold an assay is kept as soon as it has any record.
    kept = cells.groupBy("list_id", "aid").agg((keeps("old") & (F.count("old") > 0)).alias("kept_old"), keeps("new").alias("kept_new"))
    kept = written(kept.filter("kept_old or kept_new"), "kept-versions")

    both = kept.filter("kept_old and kept_new").select("list_id", "aid")
    changed = cells.withColumn("old", F.coalesce("old", F.lit(0.0))).filter("old <> new").join(both, ["list_id", "aid"], "left_semi")
    changed = ent.join(changed, ["list_id", "cid"]).select("list_id", "pos", "identifier", "aid", F.col("old").alias("old_value"), F.col("new").alias("new_value"))

    turned = kept.filter("kept_old <> kept_new")
    values = cells.join(turned, ["list_id", "aid"]).select("list_id", "cid", "aid", F.when(F.col("kept_new"), F.col("new")).otherwise(F.col("old")).alias("value"))
    whole = matrix.dense_rows(ent, turned, values, cell_key=("list_id", "cid")).join(turned, ["list_id", "aid"]).select(
        "list_id", "pos", "identifier", "aid",
        F.when(F.col("kept_old"), F.col("value")).alias("old_value"), F.when(F.col("kept_new"), F.col("value")).alias("new_value"),
    )
    return changed.unionByName(whole)


def matrix_changes_since(spark: SparkSession, folder: str) -> DataFrame:
    """What the deliveries since the start of 2026 changed in each compound-id list's matrix over assays with 10 or more actives."""
    return matrix_changes(roster_entries(spark, folder), records(spark, folder), SINCE, MIN_ACTIVES)
